"""Create the target and staging tables, and read their catalog metadata."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.operators.schema import union_with_labels
from dialhouse.quoting import literal
from dialhouse.warehouse.layout import TableLayout
from dialhouse.warehouse.table import Table, Warehouse

TARGETS = {feed.TARGET.name: feed.TARGET for feed in (contacts, evaluations, analytics)}


def create_target(
    warehouse: Warehouse,
    layout: TableLayout,
    df: DataFrame | None = None,
    *,
    recreate: bool = False,
) -> Table:
    """Create a target table and an empty staging table with the same schema, if they do not exist.

    If ``df`` is given, the new target takes its schema and rows unchanged. With ``recreate``, both
    tables are dropped and recreated, and the checkpoints of loaded files are reset.
    """
    target = warehouse.table(layout.name)
    if recreate or not target.exists:
        target.create(layout if df is None else layout.with_columns_of(df), df)
    if recreate or not target.staging.exists:
        target.staging.create(target.layout.staging)
    return target


def create_tables(
    warehouse: Warehouse,
    initial_dfs: Mapping[str, DataFrame] | None = None,
    recreate: Collection[str] = (),
) -> list[Table]:
    """Create all three targets, seeded from ``initial_dfs`` by table name. Returns them and their staging tables."""
    targets = (
        create_target(
            warehouse, layout, (initial_dfs or {}).get(name), recreate=name in recreate
        )
        for name, layout in TARGETS.items()
    )
    return [table for target in targets for table in (target, target.staging)]


def catalog_columns(*tables: Table) -> DataFrame:
    """Return column metadata in the format ``validation.catalog`` expects, with the database as the environment."""
    spark = tables[0].warehouse.spark
    values_sql = ", ".join(
        f"({literal(table.warehouse.database)}, {literal(table.name)}, {position}, {literal(name)}, {literal(dtype)})"
        for table in tables
        for position, (name, dtype) in enumerate(
            spark.table(table.catalog_name).dtypes, start=1
        )
    )
    return spark.sql(
        f"VALUES {values_sql} AS entry(environment, table_name, ordinal_position, column_name, data_type)"
    )


def describe_tables(*tables: Table) -> DataFrame:
    """Return each table's columns and ``row_count``, both read through the catalog."""
    spark = tables[0].warehouse.spark
    counts = {
        table.name: spark.table(table.catalog_name).agg(F.count("*").alias("row_count"))
        for table in tables
    }
    row_counts_df = F.broadcast(union_with_labels("table_name", counts))
    return (
        catalog_columns(*tables).drop("environment").join(row_counts_df, "table_name")
    )

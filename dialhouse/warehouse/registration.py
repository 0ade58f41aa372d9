"""Catalog registration: a standard partitioned Parquet table, and a view that exposes selected partitions."""

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from dialhouse.quoting import is_one_of, literal
from dialhouse.sources.discovery import alter_partitions, registered_partitions
from dialhouse.sources.folders import get_table_location
from dialhouse.storage import Storage

# Partition keys: the id of the write that created a folder, and the layout partition it contains.
WRITE, PART = "stored_by", "stored_in"


def register_table(
    spark: SparkSession, view: str, table: str, schema: StructType, root: str
) -> list[str]:
    """Create or update the external ``table`` located at ``root``, and return its registered partitions."""
    if spark.catalog.tableExists(table):
        if root != (existing_location := get_table_location(spark, table)):
            raise ValueError(
                f"the catalog name {view} is taken by the table in {existing_location}"
            )
        if spark.table(table).drop(WRITE, PART).schema == schema:
            return registered_partitions(spark, table)
        # The table is external, so dropping it does not delete any files.
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        spark.sql(f"DROP TABLE {table}")
    elif spark.catalog.tableExists(view):
        raise ValueError(f"the catalog name {view} is taken")
    Storage(spark, root).make_folder(root)
    partition_ddl = f"{WRITE} string, {PART} string"
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet PARTITIONED BY ({partition_ddl}) LOCATION {literal(root)}"
    )
    return []


def show_folders(
    spark: SparkSession,
    view: str,
    table: str,
    registered: Collection[str],
    folders: Collection[str],
) -> None:
    """Switch the view from the ``registered`` partitions to ``folders``. Readers see one atomic catalog update."""
    alter_partitions(spark, table, added=set(folders).difference(registered))
    partition_filter = is_one_of(
        f"concat('{WRITE}=', {WRITE}, '/{PART}=', {PART})", folders
    )
    ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {view} AS SELECT * EXCEPT ({WRITE}, {PART}) FROM {table} WHERE {partition_filter}"
    )
    alter_partitions(spark, table, dropped=set(registered).difference(folders))

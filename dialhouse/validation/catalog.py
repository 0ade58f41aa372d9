"""Schema checks on a column catalog.

A catalog has one row per ``environment``, ``table_name`` and ``ordinal_position``, with ``column_name``
and ``data_type``. ``warehouse.setup.catalog_columns`` builds one for this library's own tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.functions.logic import any_of
from dialhouse.warehouse.layout import STAGING_SUFFIX

# Prefixes of the text type names used by SQL warehouses.
TEXT_TYPE_PREFIXES = ("character", "varchar", "text")


def _filter_to_targets(catalog_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    return catalog_df.filter(
        F.col("table_name").isin(*targets, *(name + STAGING_SUFFIX for name in targets))
    )


def schema_differences(catalog_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the positions at which a target and its staging table differ in column name or type.

    Bulk loads match columns by position, so a different column order also counts as a mismatch.
    """
    is_staging = F.col("table_name").endswith(STAGING_SUFFIX)
    target_name = F.regexp_replace("table_name", f"{STAGING_SUFFIX}$", "").alias(
        "table_name"
    )

    def has_mismatch(attribute: str) -> Column:
        return F.coalesce(f"target_{attribute}", F.lit("")) != F.coalesce(
            f"staging_{attribute}", F.lit("")
        )

    return (
        _filter_to_targets(catalog_df, targets)
        .groupBy("environment", target_name, "ordinal_position")
        .agg(
            F.max(F.when(~is_staging, F.col("column_name"))).alias("target_column"),
            F.max(F.when(is_staging, F.col("column_name"))).alias("staging_column"),
            F.max(F.when(~is_staging, F.col("data_type"))).alias("target_type"),
            F.max(F.when(is_staging, F.col("data_type"))).alias("staging_type"),
        )
        .filter(has_mismatch("column") | has_mismatch("type"))
    )


def text_column_lists(catalog_df: DataFrame) -> DataFrame:
    """Return the count and ordered list of text columns for each table."""
    return (
        catalog_df.filter(
            any_of(
                F.col("data_type").startswith(prefix) for prefix in TEXT_TYPE_PREFIXES
            )
        )
        .groupBy("environment", "table_name")
        .agg(
            F.count("*").alias("text_column_count"),
            F.expr(
                "listagg(column_name, ', ') WITHIN GROUP (ORDER BY ordinal_position)"
            ).alias("column_list"),
        )
    )


def columns_starting_with(catalog_df: DataFrame, target: str, prefix: str) -> DataFrame:
    """Return the position and type of each column starting with ``prefix`` in a target and its staging table."""
    return (
        _filter_to_targets(catalog_df, [target])
        .filter(F.col("column_name").startswith(prefix))
        .select(
            "environment", "table_name", "ordinal_position", "column_name", "data_type"
        )
    )

"""Audits for data that the permissive loads drop, set to null or would fail on, but do not report."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialhouse.feeds import analytics, contacts
from dialhouse.feeds.contact_columns import (
    ATTRIBUTE_KEYS,
    CONTACT_COLUMNS,
    DOCUMENT_KEYS,
    JSON_COLUMNS,
)
from dialhouse.functions.json_text import json_members
from dialhouse.functions.text import cleaned
from dialhouse.operators.fields import Field
from dialhouse.operators.ranking import row_hash
from dialhouse.operators.schema import text_columns
from dialhouse.quoting import identifier, literal
from dialhouse.sources.windows import DAY_KEYS, partition_day

_CAST_LOSSES_SCHEMA = "array<struct<column_name string, filled_count bigint, lost_count bigint, least_lost_value string>>"
_OVERFLOWS_SCHEMA = (
    "array<struct<column_name string, byte_length bigint, max_bytes int>>"
)


def compute_quality_counts(records: DataFrame, business_id: Column) -> DataFrame:
    """Return one row with a feed's source, missing-id, valid, duplicate and staged row counts."""
    source_count = F.count("*")
    valid_count = F.count("id")
    staged_count = F.count_distinct("id")
    return records.select(business_id.alias("id")).agg(
        source_count.alias("source_rows"),
        (source_count - valid_count).alias("missing_id_rows"),
        valid_count.alias("valid_rows"),
        (valid_count - staged_count).alias("duplicates_removed"),
        staged_count.alias("staged_rows"),
    )


def summarize_analytics_dedup(records: DataFrame) -> DataFrame:
    """Return the analysis that deduplication keeps for each contact, with total and distinct candidate counts."""
    sort_columns = [*DAY_KEYS, "source_file", "row_hash", "version"]
    return (
        analytics.transform_records_with_id(records)
        .withColumn("row_hash", row_hash(analytics.HASHED_COLUMNS))
        .groupBy(analytics.ID, *sort_columns)
        .count()
        .groupBy(analytics.ID)
        .agg(
            F.max(F.struct(*sort_columns)).alias("chosen"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        .select("*", "chosen.*")
        .select(
            analytics.ID,
            *DAY_KEYS,
            "source_file",
            "version",
            "row_hash",
            "row_count",
            "distinct_rows",
        )
    )


def count_cast_losses(records: DataFrame) -> DataFrame:
    """Count the values that become null in each contact field that is cast from string to another type."""
    row = Field.row(records)
    null_flags, column_stats = {}, []
    for column in CONTACT_COLUMNS:
        if column.sql_type != "string" and (field := row.at(column.source)).is_text:
            flag_name = f"_unreadable_{column.name}"
            source_value = cleaned(field.column)
            null_flags[flag_name] = F.isnull(
                contacts.get_flat_column(records, column.name)
            )
            lost_value = F.when(F.col(flag_name), source_value)
            column_stats.append(
                F.struct(
                    F.lit(column.name),
                    F.count(source_value),
                    F.count(lost_value),
                    F.min(lost_value),
                )
            )
    aggregated = records.withColumns(null_flags).agg(
        F.array(*column_stats).cast(_CAST_LOSSES_SCHEMA).alias("totals")
    )
    return aggregated.select(F.inline("totals"))


def compute_fill_rates(records: DataFrame) -> DataFrame:
    """Compute the daily fill rate of each flattened contact column and its day-over-day change.

    A field that is renamed or dropped upstream does not fail the load, but shows up here as a sudden drop.
    """
    columns = [name for name in contacts.COLUMNS if name != contacts.LOADED]
    counts_sql = ", ".join(
        f"count_if({name} <> 'null')" if name in JSON_COLUMNS else f"count({name})"
        for name in columns
    )
    counts = F.map_from_arrays(
        F.expr(f"array({', '.join(map(literal, columns))})"),
        F.expr(f"array({counts_sql})"),
    )
    previous_rate = F.lag("fill_rate").over(
        Window.partitionBy("column_name").orderBy("partition_day")
    )
    return (
        contacts.flatten(
            records, columns, carry=[partition_day().alias("partition_day")]
        )
        .groupBy("partition_day")
        .agg(F.count("*").alias("row_count"), counts.alias("counts"))
        .select(
            "partition_day",
            F.explode("counts").alias("column_name", "filled_count"),
            "row_count",
        )
        .withColumn("fill_rate", F.col("filled_count") / F.col("row_count"))
        .withColumn("change", F.col("fill_rate") - previous_rate)
    )


def find_unmapped_attributes(records: DataFrame) -> DataFrame:
    """Find attribute keys not mapped to a column, with usage statistics and any known key differing only in case."""
    keys = F.map_keys(json_members(Field.row(records).child("attributes").as_json()))
    unknown_keys = F.filter(keys, lambda key: ~key.isin(*DOCUMENT_KEYS["attributes"]))
    known_key_lookup = F.map_from_arrays(
        F.lit([key.lower() for key in ATTRIBUTE_KEYS]), F.lit(list(ATTRIBUTE_KEYS))
    )
    lowercase_key = F.translate(
        "attribute_key", string.ascii_uppercase, string.ascii_lowercase
    )
    occurrences = records.select(
        F.explode(F.array_distinct(unknown_keys)).alias("attribute_key"),
        contacts.business_id(records).alias("contact_id"),
        partition_day().alias("partition_day"),
    )
    return occurrences.groupBy("attribute_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("contact_id").alias("contact_count"),
        F.min("partition_day").alias("first_day"),
        F.max("partition_day").alias("last_day"),
        F.try_element_at(known_key_lookup, lowercase_key).alias("known_as"),
    )


def get_column_widths(
    catalog: DataFrame, environment: str, table: str
) -> dict[str, int]:
    """Look up the maximum byte length of each string column of a warehouse table in the column catalog."""
    columns = catalog.filter(
        (F.col("environment") == environment) & (F.col("table_name") == table)
    )
    return dict(
        columns.dropna(subset="max_bytes")
        .groupBy("column_name")
        .min("max_bytes")
        .collect()
    )


def find_width_overflows(
    df: DataFrame, widths: Mapping[str, int], *id_columns: str
) -> DataFrame:
    """Find string values whose UTF-8 byte length exceeds the column width and would fail a bulk load."""

    def build_overflow_sql(name: str) -> str:
        length = f"octet_length({identifier(name)})"
        return f"IF({length} > {widths[name]}, struct({literal(name)}, {length}, {widths[name]}), NULL)"

    overflows = F.expr(
        f"array({', '.join(build_overflow_sql(name) for name in text_columns(df) if name in widths)})"
    )
    return df.select(
        *id_columns, F.inline(F.array_compact(overflows).cast(_OVERFLOWS_SCHEMA))
    )

"""Data quality checks that need only the target table. Values are checked as stored, including duplicates."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds.contact_columns import LEVEL_COLUMNS
from dialhouse.feeds.contacts import (
    ID,
    LOADED,
    SUMMARY_COLUMNS,
    UPDATED,
    with_hierarchy_levels,
)
from dialhouse.functions.logic import any_of
from dialhouse.functions.text import is_blank
from dialhouse.operators.conditions import count_per_label, filter_without_pushdown
from dialhouse.operators.schema import text_columns
from dialhouse.quoting import identifier


def load_coverage(contacts_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the contact table's counts, time range and contact ID uniqueness."""
    return contacts_df.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(ID).alias("distinct_contacts"),
        F.min("initiation_timestamp").alias("earliest_contact"),
        F.max("initiation_timestamp").alias("latest_contact"),
        F.max(UPDATED).alias("latest_update"),
        F.max(LOADED).alias("latest_etl_load"),
    ).withColumn(
        "one_row_per_contact", F.col("total_rows") == F.col("distinct_contacts")
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the business key values that appear in more than one row, with their counts."""
    counts_df = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("record_count")
    )
    return counts_df.filter("record_count > 1")


def blank_strings(df: DataFrame, except_for: Iterable[str] = ()) -> DataFrame:
    """Return the text columns that contain blank strings instead of nulls, with counts, in a single scan."""
    blank_conditions = {
        column: is_blank(identifier(column)) for column in text_columns(df, except_for)
    }
    return count_per_label(df, blank_conditions).toDF(
        "column_name", "empty_value_count"
    )


def hierarchy_population(contacts_df: DataFrame) -> DataFrame:
    """Return one row counting the contacts with hierarchy JSON and the non-null and blank values per level."""
    return contacts_df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("agent_hierarchy_groups") != "null").alias(
            "hierarchy_json_count"
        ),
        *(
            F.count(column).alias(f"level_{level}_count")
            for level, column in LEVEL_COLUMNS.items()
        ),
        *(
            F.count_if(is_blank(column)).alias(f"level_{level}_empty")
            for level, column in LEVEL_COLUMNS.items()
        ),
    )


def hierarchy_mismatches(contacts_df: DataFrame) -> DataFrame:
    """Return the rows whose level columns do not match their hierarchy JSON."""
    expected = {level: f"expected_level_{level}" for level in LEVEL_COLUMNS}
    actual = {
        column: f"actual_level_{level}" for level, column in LEVEL_COLUMNS.items()
    }
    hierarchy_df = contacts_df.select(ID, "agent_hierarchy_groups", *actual).filter(
        F.isnotnull("agent_hierarchy_groups")
    )
    pairs = list(zip(expected.values(), actual.values()))
    comparison_df = (
        with_hierarchy_levels(hierarchy_df, expected)
        .withColumnsRenamed(actual)
        .select(ID, *chain.from_iterable(pairs))
    )
    return filter_without_pushdown(
        comparison_df, any_of(~F.equal_null(*pair) for pair in pairs), ID
    )


def contacts_with_hierarchy(contacts_df: DataFrame) -> DataFrame:
    """Return the rows with at least one non-null hierarchy level, along with their hierarchy JSON."""
    levels = LEVEL_COLUMNS.values()
    return contacts_df.filter(any_of(map(F.isnotnull, levels))).select(
        ID, *levels, "agent_hierarchy_groups"
    )


def get_recently_loaded(contacts_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently loaded rows, to spot-check that agent and queue fields are populated."""
    return (
        contacts_df.select(*SUMMARY_COLUMNS)
        .orderBy(F.desc_nulls_last(LOADED), *SUMMARY_COLUMNS)
        .limit(limit)
    )

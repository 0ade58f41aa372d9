"""Queries that run individual load steps on a snapshot, returning every source row for inspection."""

from pyspark.sql import DataFrame, SparkSession

from dialhouse.feeds import contacts, evaluations
from dialhouse.feeds.contact_columns import (
    JSON_COLUMNS,
    KEY_COLUMNS,
    LEVEL_COLUMNS,
    SOURCE_TIME_COLUMNS,
)
from dialhouse.operators.schema import union_with_labels
from dialhouse.sources.snapshot import read_table


def contact_attribute_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each contact record's attributes, call data, tags and segment values into 54 scalar columns."""
    return contacts.flatten(
        read_table(spark, sf_dir, "contact_records"), KEY_COLUMNS, carry=["row_id"]
    )


def contact_nested_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contact record's ten multi-valued fields as valid JSON strings."""
    return contacts.flatten(
        read_table(spark, sf_dir, "contact_records"), JSON_COLUMNS, carry=["row_id"]
    )


def contact_local_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contact record's 13 timestamp fields in local time."""
    return contacts.flatten(
        read_table(spark, sf_dir, "contact_records"),
        SOURCE_TIME_COLUMNS,
        carry=["row_id"],
    )


def contact_hierarchy_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contact record's five agent hierarchy names, for both the current and archived schemas."""
    columns = (contacts.ID, *LEVEL_COLUMNS.values())
    levels_by_table = {
        name: contacts.flatten(
            read_table(spark, sf_dir, name), columns, carry=["row_id"]
        )
        for name in ("contact_records", "contact_archive")
    }
    return union_with_labels("source_table", levels_by_table)


def evaluation_metadata_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return typed metadata columns for every delivered evaluation revision."""
    columns = (evaluations.ID, *evaluations.METADATA_COLUMNS.values())
    return evaluations.target_form(
        read_table(spark, sf_dir, "evaluation_records"), columns, carry=["row_id"]
    )

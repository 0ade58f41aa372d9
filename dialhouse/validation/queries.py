"""Queries that run the warehouse checks against a snapshot."""

from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.feeds.contact_columns import JSON_COLUMNS
from dialhouse.operators.schema import union_with_labels
from dialhouse.sources.snapshot import SNAPSHOT_TIME, read_table, read_tables
from dialhouse.validation import catalog, content, reconcile

_BUSINESS_KEYS = {
    feed.TARGET.name: feed.ID for feed in (contacts, evaluations, analytics)
}


def _read_history_and_target(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "contact_history", "contact_target")


def check_schema_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the schema mismatches between each target and its staging table, by environment and column position."""
    return catalog.schema_differences(
        read_table(spark, sf_dir, "warehouse_columns"), list(_BUSINESS_KEYS)
    )


def catalog_text_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered list of text columns for each warehouse table."""
    return catalog.text_column_lists(read_table(spark, sf_dir, "warehouse_columns"))


def catalog_hierarchy_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positions of the hierarchy columns in each environment's contact target and staging table."""
    catalog_df = read_table(spark, sf_dir, "warehouse_columns")
    return catalog.columns_starting_with(
        catalog_df, contacts.TARGET.name, "agent_hierarchy_level_"
    )


def check_load_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the contact table's coverage and check that it has one row per contact."""
    return content.load_coverage(read_table(spark, sf_dir, "contact_target"))


def check_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate business keys in each of the three target tables."""
    duplicates_by_table = {
        name: content.duplicate_keys(read_table(spark, sf_dir, name), key)
        for name, key in _BUSINESS_KEYS.items()
    }
    return union_with_labels("table_name", duplicates_by_table)


def blank_string_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contact table's text columns that contain blank strings instead of nulls."""
    return content.blank_strings(
        read_table(spark, sf_dir, "contact_target"), except_for=JSON_COLUMNS
    )


def check_hierarchy_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the non-null and blank values for each hierarchy level in the contact table."""
    return content.hierarchy_population(read_table(spark, sf_dir, "contact_target"))


def check_hierarchy_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contact rows whose level columns do not match their hierarchy JSON."""
    return content.hierarchy_mismatches(read_table(spark, sf_dir, "contact_target"))


def hierarchy_populated_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contact rows with at least one non-null hierarchy level."""
    return content.contacts_with_hierarchy(read_table(spark, sf_dir, "contact_target"))


def newest_loaded_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most recently loaded contact rows."""
    return content.get_recently_loaded(read_table(spark, sf_dir, "contact_target"))


def check_latest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the loaded contacts that are duplicated, up to date or on the wrong version."""
    return reconcile.latest_status(*_read_history_and_target(spark, sf_dir))


def check_full_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile history and target in both directions, counting missing, extra, mismatched and matching contacts."""
    return reconcile.full_reconciliation(*_read_history_and_target(spark, sf_dir))


def reconcile_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contacts that need repair, each with its discrepancy type."""
    return reconcile.find_discrepancies(*_read_history_and_target(spark, sf_dir))


def check_column_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-column differences between target contact rows and source records of the same version."""
    return reconcile.column_differences(
        *read_tables(spark, sf_dir, "contact_records", "contact_target")
    )


def check_load_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the IDs missing from the warehouse for each day of the evaluation and analytics feeds."""

    def find_feed_gaps(feed: ModuleType, source: str) -> DataFrame:
        source_df, target_df = read_tables(spark, sf_dir, source, feed.TARGET.name)
        return reconcile.load_gaps(
            source_df, feed.business_id(source_df), target_df.select(feed.ID)
        )

    sources = {evaluations: "evaluation_records", analytics: "analytics_records"}
    return union_with_labels(
        "feed",
        {
            feed.FILES.name: find_feed_gaps(feed, source)
            for feed, source in sources.items()
        },
    )


def check_local_shift_rows(
    spark: SparkSession, sf_dir: str, *, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the UTC, expected local and stored start times of the 100 most recent contacts."""
    comparison_df = reconcile.local_shift_pairs(
        *_read_history_and_target(spark, sf_dir), run_time
    )
    return reconcile.latest_local_shifts(comparison_df)


def check_local_shift_summary(
    spark: SparkSession, sf_dir: str, *, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the last day's contacts by whether their stored start time matches the expected local time."""
    comparison_df = reconcile.local_shift_pairs(
        *_read_history_and_target(spark, sf_dir), run_time
    )
    return reconcile.local_shift_summary(comparison_df)

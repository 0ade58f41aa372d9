"""Entry points for running the feed audits on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from dialhouse.audits import estimates, landing, losses, previews
from dialhouse.audits.trace import trace_contact_stages
from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.operators.schema import union_with_labels
from dialhouse.session import scratch_folder
from dialhouse.sources.snapshot import SNAPSHOT_TIME, read_table, read_tables

# A contact that never closed and is repeatedly redelivered.
STUCK_CONTACT = "7c1d0a11-57c4-4c0d-9e11-00000000a11e"

_LANDING_TABLES = {"evaluations": "evaluation_files", "analytics": "analytics_files"}


def _read_landing_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return union_with_labels(
        "feed",
        {
            feed: read_table(spark, sf_dir, name)
            for feed, name in _LANDING_TABLES.items()
        },
    )


def preprocess_stage_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the excluded, blank, corrupt, undated and written raw lines in both file feeds."""
    metrics = {
        feed: landing.stage_metrics(read_table(spark, sf_dir, name))
        for feed, name in _LANDING_TABLES.items()
    }
    return union_with_labels("feed", metrics)


def source_file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each landing file with its partition and whether preprocessing accepts it."""
    return landing.file_inventory(_read_landing_lines(spark, sf_dir))


def corrupt_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine corrupt lines and return them with their file, line number and failure reason."""
    return landing.quarantine_corrupt_lines(
        _read_landing_lines(spark, sf_dir), scratch_folder(spark, "quarantine")
    ).drop("line_bytes")


def repair_invalid_utf8(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invalid UTF-8 lines with each bad byte replaced by ``?``."""
    return landing.repaired_lines(_read_landing_lines(spark, sf_dir))


def raw_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top-level fields and JSON types in the raw files, with the first and last day seen."""
    return landing.field_profile(_read_landing_lines(spark, sf_dir))


def lookback_missed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List landing files missed by scheduled runs with a four-day lookback window."""
    return landing.missed_files(_read_landing_lines(spark, sf_dir))


def load_quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the source, missing-id, valid, duplicate and staged rows for each load."""
    feeds = {"contacts": contacts, "evaluations": evaluations, "analytics": analytics}
    sources = read_tables(
        spark, sf_dir, "contact_records", "evaluation_records", "analytics_records"
    )
    counts = {
        name: losses.compute_quality_counts(records, feed.business_id(records))
        for (name, feed), records in zip(feeds.items(), sources)
    }
    return union_with_labels("feed", counts)


def analytics_dedup_row_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the analysis that deduplication keeps for each contact, with total and distinct candidate counts."""
    return losses.summarize_analytics_dedup(
        read_table(spark, sf_dir, "analytics_records")
    )


def cast_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values that the contact load casts to null, per column, for both source schemas."""
    table_names = ("contact_records", "contact_archive")
    losses_by_table = {
        name: losses.count_cast_losses(read_table(spark, sf_dir, name))
        for name in table_names
    }
    return union_with_labels("source_table", losses_by_table)


def column_fill_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily fill rate of each flattened contact column."""
    return losses.compute_fill_rates(read_table(spark, sf_dir, "contact_records"))


def attribute_key_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contact attribute keys that are not mapped to a column."""
    return losses.find_unmapped_attributes(read_table(spark, sf_dir, "contact_records"))


def column_width_overflow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find evaluation values that exceed their column width in the production warehouse."""
    records, catalog = read_tables(
        spark, sf_dir, "evaluation_records", "warehouse_columns"
    )
    widths = losses.get_column_widths(catalog, "prod", evaluations.TARGET.name)
    revisions = evaluations.target_form(records, carry=["row_id"])
    overflows = losses.find_width_overflows(revisions, widths, "row_id", evaluations.ID)
    return overflows.select(
        "row_id", "column_name", evaluations.ID, "byte_length", "max_bytes"
    )


def contact_width_overflow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contact values that exceed their column width in the production warehouse."""
    records, catalog = read_tables(
        spark, sf_dir, "contact_records", "warehouse_columns"
    )
    widths = losses.get_column_widths(catalog, "prod", contacts.TARGET.name)
    return losses.find_width_overflows(
        contacts.flatten(records, carry=["row_id"]), widths, "row_id", contacts.ID
    )


def backfill_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hourly partitions with contacts that are missing or stale in the warehouse."""
    return previews.find_backfill_partitions(
        *read_tables(spark, sf_dir, "contact_records", "contact_target")
    )


def merge_change_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether a full load would insert, update or keep each contact."""
    return previews.preview_merge(
        *read_tables(spark, sf_dir, "contact_records", "contact_target")
    )


def upsert_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find evaluations that a full load would overwrite with an older revision."""
    return previews.find_upsert_regressions(
        *read_tables(spark, sf_dir, "evaluation_records", "evaluation_target")
    )


def orphan_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find evaluations and analyses with no matching contact in either contact source."""
    table_names = (
        "evaluation_records",
        "analytics_records",
        "contact_records",
        "contact_archive",
    )
    return previews.find_orphan_records(*read_tables(spark, sf_dir, *table_names))


def trace_contact(
    spark: SparkSession, sf_dir: str, *, contact_id: str = STUCK_CONTACT
) -> DataFrame:
    """Return one contact's source rows, flattened rows, deduplicated versions and latest row."""
    return trace_contact_stages(
        read_table(spark, sf_dir, "contact_records"), contact_id
    )


def safe_log_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ten rows of the staged analytics batch, excluding all conversation content."""
    staged = analytics.current(
        read_table(spark, sf_dir, "analytics_records"), run_time=SNAPSHOT_TIME
    )
    return analytics.sample_for_logging(staged)


def approx_daily_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct contacts and callers per day partition and overall."""
    return estimates.estimate_daily_coverage(
        read_table(spark, sf_dir, "contact_records")
    )


def approx_delivery_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how long contact versions take to reach their hourly partition, per channel."""
    return estimates.estimate_delivery_lag(read_table(spark, sf_dir, "contact_records"))


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contacts, queues and callers that occur in at least 1% of the feed's rows."""
    return estimates.find_hot_keys(read_table(spark, sf_dir, "contact_records"))

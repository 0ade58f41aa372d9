"""Entry points that run each report against a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dialhouse.reports import abandonment, journeys, quality, service
from dialhouse.sources.snapshot import read_table, read_tables

# Training cutoff in local time. Contacts initiated from then on (the snapshot's last six days) are only scored.
SCORED_FROM = datetime(2026, 8, 27)


def queue_daily_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily volume, abandonment, wait time and talk time per queue."""
    return service.daily_queue_metrics(read_table(spark, sf_dir, "contact_records"))


def queue_peak_waiting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the peak number of waiting contacts per queue and day, for staffing."""
    return service.daily_queue_peaks(read_table(spark, sf_dir, "contact_records"))


def repeat_contact_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rate of repeat contacts within one day for each queue."""
    return journeys.repeat_rates(read_table(spark, sf_dir, "contact_records"))


def hierarchy_workload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return contact counts, agent counts and talk time at every level of the agent hierarchy."""
    return service.hierarchy_totals(read_table(spark, sf_dir, "contact_records"))


def contact_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the contact, evaluation and analytics feeds into one row per contact."""
    return service.overview(
        *read_tables(
            spark, sf_dir, "contact_records", "evaluation_records", "analytics_records"
        )
    )


def agent_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return contact and evaluation metrics per agent."""
    return quality.scorecard(
        *read_tables(spark, sf_dir, "contact_records", "evaluation_records")
    )


def evaluation_question_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the answer distribution per evaluation form and question."""
    return quality.answer_distribution(read_table(spark, sf_dir, "evaluation_records"))


def evaluation_section_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return score statistics per evaluation form and section."""
    return quality.section_scores(read_table(spark, sf_dir, "evaluation_records"))


def analytics_category_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily conversation counts and mean customer sentiment per matched category."""
    return quality.daily_category_metrics(
        read_table(spark, sf_dir, "analytics_records")
    )


def transcript_sentiment_by_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count negative and positive transcript turns per queue and speaker."""
    return quality.sentiment_by_queue(
        *read_tables(spark, sf_dir, "analytics_records", "contact_records")
    )


def audio_quality_by_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return audio quality per agent device configuration, with the customer side for comparison."""
    return quality.audio_by_device(read_table(spark, sf_dir, "contact_records"))


def contact_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contact's numbered versions with their validity periods."""
    return journeys.version_history(read_table(spark, sf_dir, "contact_records"))


def contact_transfer_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each contact to the root of its transfer chain."""
    return journeys.transfer_chains(read_table(spark, sf_dir, "contact_records"))


def contact_case_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group directly or transitively linked contacts into customer cases."""
    return journeys.case_groups(read_table(spark, sf_dir, "contact_records"))


def abandonment_model(
    spark: SparkSession, sf_dir: str, *, scored_from: datetime = SCORED_FROM
) -> DataFrame:
    """Predict the abandonment probability of recent queued contacts with a model trained on earlier ones."""
    return abandonment.score_recent(
        read_table(spark, sf_dir, "contact_records"), scored_from
    )

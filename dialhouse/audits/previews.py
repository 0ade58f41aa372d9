"""Dry-run load previews and referential integrity checks across feeds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.feeds.contacts import ID, UPDATED
from dialhouse.feeds.evaluations import SCORE, SUBMITTED
from dialhouse.functions.text import cleaned
from dialhouse.operators.joins import join_skewed
from dialhouse.operators.merge import newest_wins
from dialhouse.operators.ranking import keep_max_per_key
from dialhouse.operators.schema import union_with_labels
from dialhouse.sources.windows import HOUR_KEYS


def preview_merge(records: DataFrame, target: DataFrame) -> DataFrame:
    """Report whether a full contact load would insert, update or keep each source contact."""
    incoming = contacts.get_latest_update_times(
        contacts.flatten(records, [ID, UPDATED])
    )
    merge_decisions = newest_wins(ID, UPDATED).verdicts(
        target.select(ID, UPDATED), incoming
    )
    merge_stats = merge_decisions.groupBy(ID).agg(
        F.max(UPDATED).alias("stored_timestamp"),
        F.count("*").alias("target_rows"),
        F.count_if("replaced").alias("rows_replaced"),
    )
    action = (
        F.when(F.isnull("target_rows"), "insert")
        .when(F.col("rows_replaced") > 0, "update")
        .otherwise("keep")
    )
    return (
        incoming.withColumnRenamed(UPDATED, "incoming_timestamp")
        .join(merge_stats, ID, "left")
        .select(
            ID,
            action.alias("action"),
            "incoming_timestamp",
            "stored_timestamp",
            "target_rows",
            "rows_replaced",
        )
        .fillna(0, ["target_rows", "rows_replaced"])
    )


def find_backfill_partitions(records: DataFrame, target: DataFrame) -> DataFrame:
    """Find hourly partitions to backfill because they hold current rows that are missing or stale in the target.

    Among an hour's ``current_contacts``, a contact is missing if the target has no row for it, and stale if
    the target only has versions with an older or null update timestamp.
    """
    current = keep_max_per_key(
        contacts.rank_duplicates(records, carry=HOUR_KEYS), [ID], [UPDATED, "copy_rank"]
    )
    stored = contacts.get_latest_update_times(target).toDF("stored_id", "stored_update")
    is_stale = F.coalesce(
        F.col("stored_update") < F.col(UPDATED),
        F.isnotnull("stored_id") & F.isnotnull(UPDATED),
    )
    return (
        current.join(stored, F.col(ID) == F.col("stored_id"), "left")
        .groupBy(*HOUR_KEYS)
        .agg(
            F.count("*").alias("current_contacts"),
            F.count_if(F.isnull("stored_id")).alias("missing_contacts"),
            F.count_if(is_stale).alias("stale_contacts"),
        )
        .filter("missing_contacts + stale_contacts > 0")
    )


def find_upsert_regressions(records: DataFrame, target: DataFrame) -> DataFrame:
    """Find evaluations that the unconditional upsert would overwrite with an older revision."""
    incoming = evaluations.current(records, SUBMITTED, SCORE, "source_file").alias(
        "incoming"
    )
    stored = keep_max_per_key(
        target.filter(F.isnotnull(SUBMITTED)), [evaluations.ID], [SUBMITTED, SCORE]
    ).alias("stored")
    stored_time = F.col(f"stored.{SUBMITTED}")
    incoming_time = F.col(f"incoming.{SUBMITTED}")
    return (
        stored.join(incoming, evaluations.ID)
        .filter(incoming_time.isNull() | (incoming_time < stored_time))
        .select(
            evaluations.ID,
            stored_time.alias("stored_submit_timestamp"),
            incoming_time.alias("incoming_submit_timestamp"),
            F.col(f"stored.{SCORE}").alias("stored_score"),
            F.col(f"incoming.{SCORE}").alias("incoming_score"),
            "incoming.source_file",
        )
    )


def find_orphan_records(
    evaluation_records: DataFrame,
    analytics_records: DataFrame,
    *contact_sources: DataFrame,
) -> DataFrame:
    """Find evaluations and analyses whose contact id is missing or not found in any contact source."""
    known_ids = reduce(
        DataFrame.union, (contacts.flatten(source, [ID]) for source in contact_sources)
    ).distinct()
    evaluation_refs = evaluations.current(evaluation_records, ID).select(
        evaluations.ID, cleaned(ID)
    )
    analytics_refs = (
        analytics.transform_records_with_id(analytics_records)
        .select(ID)
        .distinct()
        .select(ID, ID)
    )
    contact_refs = union_with_labels(
        "feed",
        {
            "evaluations": evaluation_refs.toDF("record_id", ID),
            "analytics": analytics_refs.toDF("record_id", ID),
        },
    )
    reason = F.when(F.isnull(ID), "no_contact_id").otherwise("unknown_contact")
    return join_skewed(contact_refs, known_ids, ID, "left_anti").select(
        "feed", "record_id", ID, reason.alias("reason")
    )

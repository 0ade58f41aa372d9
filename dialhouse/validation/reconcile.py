"""Reconcile a target table with its feed, and the contact table with an independent contact version history.

The history stores UTC wall-clock timestamps and the target stores local ones, so the target should be
two hours ahead. Stored ids are compared without normalization.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.clock import LOCAL_OFFSET, to_utc
from dialhouse.feeds import contacts
from dialhouse.feeds.contacts import ID, LOADED, UPDATED, get_latest_update_times
from dialhouse.functions.logic import total
from dialhouse.functions.times import timestamp_ntz_literal
from dialhouse.operators.conditions import count_per_label
from dialhouse.operators.joins import join_skewed
from dialhouse.operators.ranking import keep_first_per_key
from dialhouse.sources.windows import DAY_KEYS


def compare_update_times(expected_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare each contact's target rows with its single update timestamp in ``expected_df``.

    Of a contact's ``target_rows``, ``matching_rows`` have that timestamp (null-safe equality) and
    ``untimed_rows`` have a null one. ``in_source`` indicates whether the contact is in ``expected_df``,
    and ``expects_time`` whether its expected timestamp is non-null.
    """
    is_expected = F.col("is_expected")
    has_timestamp = F.isnotnull(UPDATED)
    version_counts_df = (
        _union_expected_and_target(expected_df, target_df)
        .groupBy(ID, UPDATED)
        .agg(
            F.bool_or(is_expected).alias("is_expected"),
            F.count_if(~is_expected).alias("stored"),
        )
    )
    return version_counts_df.groupBy(ID).agg(
        F.bool_or(is_expected).alias("in_source"),
        F.bool_or(is_expected & has_timestamp).alias("expects_time"),
        total("stored").alias("target_rows"),
        total("stored", where=is_expected).alias("matching_rows"),
        total("stored", where=~has_timestamp).alias("untimed_rows"),
    )


def latest_status(history_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count the contacts present in both tables by status: duplicated, up to date or timestamp mismatch."""
    status = (
        F.when(F.col("target_rows") > 1, "DUPLICATE")
        .when(
            F.col("actual_timestamp") == F.col("expected_timestamp"), "LATEST MATCHES"
        )
        .otherwise("TIMESTAMP MISMATCH")
    )
    matched_df = _latest_times(history_df, target_df).filter(
        "in_source AND target_rows > 0"
    )
    return matched_df.groupBy(status.alias("validation_status")).agg(
        F.count("*").alias("contact_count")
    )


def full_reconciliation(history_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count the missing contacts and the extra, mismatched and matching target rows.

    A null timestamp on either side counts as a match here; ``find_discrepancies`` is stricter.
    """
    in_source = F.col("in_source")
    target_rows = F.col("target_rows")
    other_timestamp_rows = target_rows - F.col("matching_rows") - F.col("untimed_rows")
    mismatched_rows = F.when(F.col("expects_time"), other_timestamp_rows).otherwise(0)
    totals_df = compare_update_times(
        get_latest_update_times(_to_local_time(history_df)), target_df
    ).agg(
        F.count_if(target_rows == 0).alias("MISSING_FROM_FLATTENED"),
        total(target_rows, where=~in_source).alias("EXTRA_IN_FLATTENED"),
        total(mismatched_rows).alias("TIMESTAMP_MISMATCH"),
        total(target_rows - mismatched_rows, where=in_source).alias("LATEST_MATCHES"),
    )
    return totals_df.unpivot(
        [], totals_df.columns, "validation_status", "contact_count"
    ).filter("contact_count > 0")


def find_discrepancies(history_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the contacts that need repair, each with the first discrepancy type that applies."""
    expected = F.col("expected_timestamp")
    actual = F.col("actual_timestamp")
    target_rows = F.col("target_rows")
    discrepancy_type = (
        F.when(target_rows == 0, "MISSING")
        .when(~F.col("in_source"), "EXTRA")
        .when(target_rows > 1, "DUPLICATE")
        .when(actual.isNull() != expected.isNull(), "NULL_TIME")
        .when(actual + LOCAL_OFFSET == expected, "NOT_SHIFTED")
        .when(actual < expected, "STALE")
        .when(actual > expected, "AHEAD")
    )
    classified_df = _latest_times(history_df, target_df).select(
        ID, discrepancy_type.alias("fault"), expected, actual, target_rows
    )
    return classified_df.filter(F.isnotnull("fault"))


def column_differences(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count, per column, the target contact rows that differ from the current loader's output for the same version.

    Every column is listed with the number of ``compared_rows`` and of ``unpaired_rows``, whose version is missing
    from the source. A null timestamp counts as one version. A merge never replaces a row with one that has the
    same non-null timestamp, so errors from older loaders persist until a rebuild.
    """
    expected_df = contacts.target_rows(source_df, latest_only=False)
    join_condition = F.expr(
        f"stored.{ID} = expected.{ID} AND stored.{UPDATED} <=> expected.{UPDATED}"
    )
    joined_df = join_skewed(
        target_df.alias("stored"), expected_df.alias("expected"), join_condition, "left"
    )
    columns = [
        name
        for name in expected_df.columns
        if name in target_df.columns and name != LOADED
    ]
    is_matched = f"expected.{ID} IS NOT NULL"
    conditions = {
        name: F.expr(f"{is_matched} AND stored.{name} IS DISTINCT FROM expected.{name}")
        for name in columns
    }
    totals = {"compared_rows": F.expr(is_matched), "unpaired_rows": ~F.expr(is_matched)}

    def get_count(label: Column | str) -> Column:
        return F.coalesce(F.col("counts")[label], F.lit(0))

    return (
        count_per_label(joined_df, conditions | totals)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "rows"))).alias(
                "counts"
            )
        )
        .withColumn("column_name", F.explode(F.lit(columns)))
        .withColumns(
            {"differing_rows": get_count(F.col("column_name"))}
            | {name: get_count(name) for name in totals}
        )
        .drop("counts")
    )


def load_gaps(
    source_df: DataFrame, business_id: Column, stored_ids_df: DataFrame
) -> DataFrame:
    """Count the distinct ids delivered in each daily feed partition and how many are missing from the target."""
    delivered_df = source_df.select(*DAY_KEYS, business_id.alias("id")).distinct()
    stored_df = stored_ids_df.toDF("stored_id").distinct()
    return (
        delivered_df.join(stored_df, F.col("id") == F.col("stored_id"), "left")
        .groupBy(*DAY_KEYS)
        .agg(
            F.count("id").alias("delivered_ids"),
            (F.count("id") - F.count("stored_id")).alias("missing_ids"),
        )
    )


def local_shift_pairs(
    history_df: DataFrame, target_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return the UTC, expected local and each stored local start time for contacts initiated in the last day.

    A history row with a null update timestamp counts as the latest, matching a SQL warehouse's descending sort.
    """
    start_time = F.col("initiation_timestamp")
    recent_df = history_df.filter(
        F.isnotnull(ID)
        & (start_time >= timestamp_ntz_literal(to_utc(run_time) - timedelta(days=1)))
    )
    expected_df = keep_first_per_key(
        recent_df, [ID], [F.desc_nulls_first(UPDATED), start_time.desc()]
    ).select(
        ID,
        start_time.alias("source_utc"),
        (start_time + LOCAL_OFFSET).alias("expected_local"),
    )
    stored_df = target_df.select(ID, start_time.alias("flattened_timestamp"))
    status = F.when(
        F.col("flattened_timestamp") == F.col("expected_local"), "MATCH"
    ).otherwise("MISMATCH")
    # Force a sort-merge join: both sides grow, and Spark estimates two columns of the wide target as broadcastable.
    pairs_df = join_skewed(stored_df, expected_df.hint("merge"), ID)
    return pairs_df.select(
        *expected_df.columns, "flattened_timestamp", status.alias("validation_status")
    )


def latest_local_shifts(pairs_df: DataFrame, limit: int = 100) -> DataFrame:
    return pairs_df.orderBy(F.desc("source_utc"), ID, "flattened_timestamp").limit(
        limit
    )


def local_shift_summary(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("validation_status").agg(F.count("*").alias("record_count"))


def _union_expected_and_target(
    expected_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Union both sides. Unlike a join, grouping the union partially aggregates skewed keys before the shuffle."""
    return (
        expected_df.select(ID, UPDATED, F.lit(True).alias("is_expected"))
        .union(target_df.select(ID, UPDATED, F.lit(False)))
        .filter(F.isnotnull(ID))
    )


def _to_local_time(history_df: DataFrame) -> DataFrame:
    return history_df.select(ID, (F.col(UPDATED) + LOCAL_OFFSET).alias(UPDATED))


def _latest_times(history_df: DataFrame, target_df: DataFrame) -> DataFrame:
    is_expected = F.col("is_expected")
    return (
        _union_expected_and_target(_to_local_time(history_df), target_df)
        .groupBy(ID)
        .agg(
            F.bool_or(is_expected).alias("in_source"),
            F.max(F.when(is_expected, F.col(UPDATED))).alias("expected_timestamp"),
            F.max(F.when(~is_expected, F.col(UPDATED))).alias("actual_timestamp"),
            F.count_if(~is_expected).alias("target_rows"),
        )
    )

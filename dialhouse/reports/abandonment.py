"""Abandonment prediction for queued contacts, using features known at enqueue time.

The model is naive Bayes: each feature value shifts the log-odds of abandonment by the difference between
its own log-odds and the overall log-odds. Training uses integer counts and is not iterative, so it
costs only a few aggregations and the probabilities are deterministic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds import contacts
from dialhouse.functions.times import timestamp_ntz_literal
from dialhouse.operators.joins import join_skewed
from dialhouse.session import materialize

# Channel and initiation method are not independent, so they are combined into one feature, ``entry``.
FEATURES = ("queue_name", "entry", "hour_of_day", "on_weekend")

# Smoothing pseudo-count: each value starts with this many contacts at the overall rate, which dampens rare values.
_PRIOR_WEIGHT = 25


def build_features(contact_records: DataFrame) -> DataFrame:
    """Build the features and ``abandoned`` label (no agent answered) for current contacts that entered a queue."""
    required_cols = (
        "initiation_timestamp",
        "queue_name",
        "channel",
        "initiation_method",
        "agent_arn",
    )
    return (
        contacts.current(contact_records, *required_cols)
        .dropna(subset=["queue_name", "initiation_timestamp"])
        .select(
            contacts.ID,
            "initiation_timestamp",
            "queue_name",
            F.struct("channel", "initiation_method").alias("entry"),
            F.hour("initiation_timestamp").alias("hour_of_day"),
            (F.weekday("initiation_timestamp") >= 5).alias("on_weekend"),
            F.isnull("agent_arn").alias("abandoned"),
        )
    )


def predict(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add the abandonment ``probability`` to ``scoring_df``. Feature values unseen in training have no effect."""
    total_count, abandoned_count = training_df.agg(
        F.count("*"), F.count_if("abandoned")
    ).first()
    overall_rate = F.lit((abandoned_count + 1) / (total_count + 2))
    smoothed_rate = (F.count_if("abandoned") + _PRIOR_WEIGHT * overall_rate) / (
        F.count("*") + _PRIOR_WEIGHT
    )
    shift = _log_odds(smoothed_rate) - _log_odds(overall_rate)

    scored = scoring_df
    log_odds = _log_odds(overall_rate)
    for feature in FEATURES:
        shifts = training_df.groupBy(feature).agg(shift.alias(f"shift_by_{feature}"))
        scored = join_skewed(scored, shifts, feature, "left")
        log_odds += F.zeroifnull(f"shift_by_{feature}")
    return scored.select(
        *scoring_df.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def score_recent(contact_records: DataFrame, local_cutoff: datetime) -> DataFrame:
    """Train on contacts initiated before ``local_cutoff``, a local wall-clock time, and score the rest."""
    features = materialize(build_features(contact_records))
    is_train = F.col("initiation_timestamp") < timestamp_ntz_literal(local_cutoff)
    return predict(features.filter(is_train), features.filter(~is_train)).select(
        contacts.ID, "abandoned", "probability"
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))

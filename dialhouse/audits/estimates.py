"""Single-scan approximate statistics for very large contact feeds. Fixed-size sketches are shuffled instead of keys."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds import contacts
from dialhouse.functions.logic import total
from dialhouse.sources.windows import partition_day, partition_hour

# Grouping keys used by loads and reports, mapped to their flattened column names.
SKEW_CHECK_KEYS = {
    "contact": contacts.ID,
    "queue": "queue_arn",
    "caller": "customer_endpoint_address",
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
# A frequent-items sketch with n counters has an error below 3 / n of the row count.
_COUNTERS_PER_HOT_KEY = 30

_HOUR, _DAY = 3600, 86_400


def estimate_daily_coverage(records: DataFrame) -> DataFrame:
    """Count rows and estimate distinct contacts and callers per day partition, plus an overall ``all`` row."""
    keys = {
        "approx_contacts": SKEW_CHECK_KEYS["contact"],
        "approx_callers": SKEW_CHECK_KEYS["caller"],
    }
    sketches = (
        F.hll_sketch_agg(key, _SKETCH_BITS).alias(name) for name, key in keys.items()
    )
    daily_stats = (
        contacts.flatten(
            records, list(keys.values()), carry=[partition_day().alias("partition_day")]
        )
        .groupBy("partition_day")
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    overall_stats = daily_stats.agg(
        F.lit("all"), total("row_count"), *map(F.hll_union_agg, keys)
    )
    return daily_stats.union(overall_stats).withColumns(
        {name: F.hll_sketch_estimate(name) for name in keys}
    )


def estimate_delivery_lag(records: DataFrame) -> DataFrame:
    """Estimate delivery lag per channel, in seconds from a version's update time to the end of its arrival hour."""
    lag = (
        F.unix_seconds(partition_hour())
        + _HOUR
        - F.unix_seconds(contacts.get_update_timestamp(records))
    )
    channel_stats = (
        contacts.flatten(records, ["channel"], carry=[lag.alias("lag")])
        .groupBy("channel")
        .agg(
            F.count("lag").alias("row_count"),
            F.count_if(F.col("lag") > _DAY).alias("over_day_count"),
            F.max("lag").alias("max_lag"),
            F.percentile_approx(
                "lag", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("lags"),
        )
    )
    quantiles = {name: F.get("lags", index) for index, name in enumerate(_QUANTILES)}
    return channel_stats.filter("row_count > 0").withColumns(quantiles).drop("lags")


def find_hot_keys(
    records: DataFrame,
    min_fraction: float = 0.01,
    keys: Mapping[str, str] = SKEW_CHECK_KEYS,
) -> DataFrame:
    """Find key values that occur in at least ``min_fraction`` of all rows and would skew a shuffle on that key.

    The count error is at most a tenth of that fraction. The cutoff is set slightly below ``min_fraction`` to
    avoid false negatives; values below two thirds of ``min_fraction`` are never returned.
    """
    cutoff = 0.8 * min_fraction
    top_k = math.ceil(1 / cutoff)
    num_counters = math.ceil(_COUNTERS_PER_HOT_KEY / min_fraction)
    sketches = contacts.flatten(records, list(keys.values())).agg(
        F.count("*").alias("all_rows"),
        *(
            F.expr(f"approx_top_k({column}, {top_k}, {num_counters})").alias(name)
            for name, column in keys.items()
        ),
    )
    return (
        sketches.unpivot("all_rows", list(keys), "key_name", "frequent")
        .select("*", F.inline("frequent").alias("key_value", "approx_rows"))
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= F.col("all_rows") * cutoff)
        )
        .select("key_name", "key_value", "approx_rows")
    )

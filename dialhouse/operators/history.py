"""Per-key event sequencing: sequence numbers and next-event timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialhouse.functions.times import ntz_to_epoch_seconds


def sequence_events(events: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Add ``place``, the 1-based sequence number per key, and ``next_time``, null for the last event.

    ``events`` must have one row per non-null key and wall-clock timestamp. It is scanned twice.

    A window partitioned by key alone would sort all events of a hot key in one task. Instead, events
    are numbered within one-minute buckets, then offset using one narrow summary row per bucket.
    """
    events = events.withColumn("_minute", F.floor(ntz_to_epoch_seconds(ts_col) / 60))
    by_key = Window.partitionBy(key).orderBy("_minute")
    by_minute = Window.partitionBy(key, "_minute").orderBy(ts_col)
    buckets = (
        events.groupBy(key, "_minute")
        .agg(F.count("*").alias("_events"), F.min(ts_col).alias("_opens"))
        .select(
            key,
            "_minute",
            (F.sum("_events").over(by_key) - F.col("_events")).alias("_earlier"),
            F.lead("_opens").over(by_key).alias("_next_opens"),
        )
    )
    sequence_cols = {
        "place": F.col("_earlier") + F.row_number().over(by_minute),
        "next_time": F.coalesce(F.lead(ts_col).over(by_minute), "_next_opens"),
    }
    return (
        events.join(buckets, [key, "_minute"])
        .withColumns(sequence_cols)
        .drop("_minute", "_earlier", "_next_opens")
    )

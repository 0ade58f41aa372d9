"""Join helpers for skewed keys."""

from pyspark.sql import Column, DataFrame

_MAX_PARTITIONS = 1 << 30


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without merging partitions or moving rows."""
    return df.coalesce(_MAX_PARTITIONS)


def join_skewed(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Column | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join that splits hot keys in ``skewed_df`` across tasks.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle and the
    next operator does not rely on the join's partitioning. Neither holds next to an aggregation or ranking
    on the same key, so all rows for that key would land in one task. A side measured as small is still broadcast.
    """
    return _hide_partitioning(
        _hide_partitioning(skewed_df).join(_hide_partitioning(lookup_df), on, how)
    )

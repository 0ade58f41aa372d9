"""Helpers for filtering without predicate pushdown and counting multiple conditions in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column, key: str) -> DataFrame:
    """Filter like ``df.where(condition)`` without predicate pushdown, for expensive columns such as parsed JSON.

    Spark would push a filter below the parse and repeat the parse for each reference, but it leaves a generator
    in place. The ``key`` column passes through that generator, which also blocks pushdown of filters inferred
    from joins on it.
    """
    return df.withColumn(key, F.explode(F.when(condition, F.array(key))))


def count_per_label(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return ``(label, rows)`` counts for each labelled condition that matches at least one row.

    Rows are exploded only for the conditions they match, and each task shuffles one partial count per label.
    On a wide table, one aggregate per condition would generate more code than the JVM will compile.
    """
    matched_labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    ).cast("array<string>")
    return (
        df.select(F.explode(F.array_compact(matched_labels)).alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("rows"))
    )

"""Deduplication by key, with ranking and tiebreaker helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialhouse.functions.json_text import to_compact_json
from dialhouse.quoting import identifier


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the greatest ``rank_by`` values per key, compared in order. Nulls rank lowest."""
    return keep_first_per_key(
        df, keys, [F.desc_nulls_last(column) for column in rank_by]
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in the given sort order. Null is treated like any other key value.

    Spark plans this filter as a window group limit on both sides of the shuffle. Each task therefore
    emits one row per key, so even a heavily skewed key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def count_non_null(values: Iterable[Column | str]) -> Column:
    """Count how many of ``values`` are non-null in each row."""
    return reduce(add, (F.isnotnull(value).cast("int") for value in values))


def row_hash(columns: Iterable[str]) -> Column:
    """Return the SHA-256 of the columns as a compact JSON object, which other systems can reproduce."""
    return F.sha2(to_compact_json(F.struct(*columns)), 256)


def content_tiebreaker(df: DataFrame) -> Column:
    """Return a cheap content hash as a final tiebreaker, keeping the selected row deterministic across retries."""

    def to_hashable(name: str, sql_type: str) -> Column | str:
        return (
            to_compact_json(name)
            if "map<" in sql_type or "variant" in sql_type
            else name
        )

    return F.xxhash64(
        *(to_hashable(identifier(name), sql_type) for name, sql_type in df.dtypes)
    )

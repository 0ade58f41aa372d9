"""Helpers for aligning a batch's columns with a target schema."""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dialhouse.quoting import identifier


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if any would collide."""
    names = [name.lower() for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"source columns differ only in case: {', '.join(collisions)}")
    return df if names == df.columns else df.toDF(*names)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns by name to match ``schema``. Missing columns become typed nulls."""
    source_types = {field.name: field.dataType for field in df.schema}
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df

    def align_column(field: StructField) -> Column | str:
        name = identifier(field.name)
        if source_types.get(field.name) == field.dataType:
            return name
        value = F.col(name) if field.name in source_types else F.lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(align_column, schema))


def text_columns(df: DataFrame, except_for: Iterable[str] = ()) -> list[str]:
    """Return the string column names in schema order, excluding those in ``except_for``."""
    excluded = set(except_for)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in excluded
    ]


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that labels each row's source."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)

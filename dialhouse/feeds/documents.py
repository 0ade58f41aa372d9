"""Shared helpers for the evaluation and analytics feeds, which both arrive as JSON Lines files."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import MapType, StringType, StructField, StructType

from dialhouse.functions.text import unless_blank
from dialhouse.operators.fields import Field
from dialhouse.operators.schema import lowercase_columns
from dialhouse.sources.windows import DAY_KEYS

log = logging.getLogger(__name__)

UNKNOWN_FIELDS = "unknown_fields"


@dataclass(frozen=True)
class FileFeed:
    """A JSON Lines feed and the known top-level fields of its records."""

    name: str
    fields: tuple[str, ...]
    keeps_source_file: bool

    @property
    def schema(self) -> StructType:
        """The preprocessed schema. Unknown fields are stored by name in a single map column."""
        known_fields = [
            StructField(field.lower(), StringType()) for field in self.fields
        ]
        unknown_map_field = StructField(
            UNKNOWN_FIELDS, MapType(StringType(), StringType())
        )
        lineage_columns = (
            ("source_file", *DAY_KEYS) if self.keeps_source_file else DAY_KEYS
        )
        return StructType(
            [
                *known_fields,
                unknown_map_field,
                *(StructField(name, StringType()) for name in lineage_columns),
            ]
        )


def union_layouts(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas. Columns with conflicting types become strings (JSON if nested)."""
    dfs = [lowercase_columns(df) for df in dfs]
    type_counts = Counter(
        name for name, _ in {column for df in dfs for column in df.dtypes}
    )
    aligned_dfs = (
        df.withColumns(
            {
                name: Field.row(df).child(name).as_text()
                for name in df.columns
                if type_counts[name] > 1
            }
        )
        for df in dfs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aligned_dfs)


def make_multi_layout_transform(
    transform: Callable[..., DataFrame], run_time: datetime | None
) -> Callable[..., DataFrame]:
    """Return a load step that unions DataFrames with different schemas and applies ``transform``."""
    return lambda *dfs: transform(union_layouts(*dfs), run_time=run_time)


def json_column(row: Field, name: str) -> Column:
    """Return a semi-structured column as a JSON string, or null if it is blank, missing or a non-string scalar."""
    field = row.child(name)
    if field.is_text:
        return unless_blank(field.column)
    if field.exists and not field.is_nested:
        log.warning(
            "column %s is %s, not JSON; it is loaded as null",
            name,
            field.data_type.simpleString(),
        )
    return field.as_json()


def with_metadata(
    records: DataFrame, column: str, keys: Iterable[str]
) -> tuple[DataFrame, Field]:
    """Parse the metadata ``keys`` once into a struct column; return the updated records and that struct field."""
    source_field = Field.row(records).child(column)
    if not source_field.exists:
        log.warning("the batch has no %s; the columns taken from it are null", column)
    metadata = source_field.as_struct(keys)
    return records.withColumn("_members", metadata.column), Field(
        metadata.data_type, ("_members",)
    )

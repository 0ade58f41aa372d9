"""Shared Spark helpers for ordering documents and passing their text to Python workers."""

import os
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dialhouse.llm.arrays import to_binary_array, slice_by_size

# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = (1 << 63) - 1

# Bytes of text processed at a time in Python, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64


def id_nulls_last(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID_SENTINEL))


def document_key() -> Column:
    """Build a sort key of id (nulls last) and text hash. Rows with equal keys are treated as the same document."""
    # Cast to the exact type the key has once stored. Otherwise a join adds an implicit cast and an extra shuffle.
    return F.struct(id_nulls_last(), F.xxhash64("text")).cast(
        "struct<id: long, text_hash: long>"
    )


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing the other columns into a ``row`` struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def unpack_extra_columns(docs: DataFrame) -> DataFrame:
    """Restore the columns packed by ``pack_extra_columns``, keeping the current ``text``."""
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` if it is an absolute path; otherwise resolve it against ``TOKENIZER_DIR``."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


class _PickleByValue:
    """Serializes a value with cloudpickle. Broadcasts use plain pickle, which sends classes by name only."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: int | str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of text. An oversized row gets its own slice."""
    for batch in batches:
        sizes = (
            pc.binary_length(to_binary_array(batch.column(column))).to_numpy()
            + _ROW_BYTES
        )
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, max_bytes))


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: int | str, block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Slice the batches and group consecutive slices into blocks of about ``block_bytes``."""
    block, buffered_bytes = [], 0
    for batch in text_slices(batches, column, min(block_bytes, SLICE_BYTES)):
        block.append(batch)
        buffered_bytes += batch.nbytes + _ROW_BYTES * len(batch)
        if buffered_bytes >= block_bytes:
            yield block
            block, buffered_bytes = [], 0
    if block:
        yield block


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename the columns to ``_0``, ``_1``, ... to avoid name collisions."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def position(df: DataFrame, column: str) -> int:
    return [name.lower() for name in df.columns].index(column)


def annotate(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` in a single pass, without a shuffle.

    ``compute`` receives a slice of each column in ``input_cols``, the first as binary with nulls replaced by
    empty bytes. It must return one array or list per new column.
    """
    new_schema = StructType.fromDDL(schema)
    renamed = with_positional_names(df)
    types = [to_arrow_type(field.dataType) for field in new_schema]
    text_index, *other_indices = (position(df, name) for name in input_cols)
    passthrough = [
        i for i, name in enumerate(df.columns) if name.lower() not in new_schema.names
    ]
    out_schema = StructType(
        [renamed.schema[i] for i in passthrough] + new_schema.fields
    )

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_index, SLICE_BYTES):
            computed = compute(
                to_binary_array(batch.column(text_index)),
                *map(batch.column, other_indices),
            )
            yield pa.record_batch(
                [*map(batch.column, passthrough), *map(pa.array, computed, types)],
                out_schema.names,
            )

    return renamed.mapInArrow(add_columns, out_schema).toDF(
        *(df.columns[i] for i in passthrough), *new_schema.names
    )

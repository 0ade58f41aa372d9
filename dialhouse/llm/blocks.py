"""Pack rows into compressed blocks and route batched messages to them.

A byte offset within a block is a stable corpus position, independent of row ids. Operators that emit a result
every few bytes can therefore shuffle one list per block and destination instead of one row per result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.llm.arrays import change_mask, to_list_array, sizes_to_offsets, find_runs
from dialhouse.llm.documents import text_blocks
from dialhouse.session import materialize


def materialize_blocks(df: DataFrame, text_column: int, block_bytes: int) -> DataFrame:
    """Materialize one row per block: its ``block`` id, text ``size`` and serialized ``rows``. Does not shuffle."""
    pack = partial(_pack_blocks, text_column=text_column, block_bytes=block_bytes)
    return materialize(df.mapInArrow(pack, "block long, size long, rows binary"))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], text_column: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, slices in enumerate(
        text_blocks(batches, text_column, block_bytes), first_block_id
    ):
        rows = pa.concat_batches(slices)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write(rows)
        size = rows[text_column].nbytes
        yield pa.record_batch(
            {
                "block": [block_id],
                "size": [size],
                "rows": [sink.getvalue().to_pybytes()],
            }
        )


def unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, pa.RecordBatch]]:
    """Yield each block's id, its deserialized rows and the input row that contained it."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for block_row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        rows = pa.ipc.open_stream(
            block_row["rows"][0].as_buffer(), options=options
        ).read_next_batch()
        yield block_row["block"][0].as_py(), rows, block_row


def build_messages(
    schema: pa.Schema, destinations: np.ndarray, **columns: np.ndarray | list | int
) -> pa.RecordBatch:
    """Build one row per run of equal ``destinations``, which populate the schema's first column.

    Arrays are split into lists at the run boundaries, scalars are repeated in every row, and Python lists supply
    one value per row. Omitted columns are null.
    """
    starts, sizes = find_runs(change_mask(destinations))

    def build_column(values: np.ndarray | list | int | None) -> pa.Array | list:
        if isinstance(values, np.ndarray):
            return to_list_array(values, sizes_to_offsets(sizes))
        return values if isinstance(values, list) else [values] * len(starts)

    return pa.record_batch(
        [
            destinations[starts],
            *(build_column(columns.get(name)) for name in schema.names[1:]),
        ],
        schema,
    )


def flatten_list_columns(
    rows: pa.Table | pa.RecordBatch, *columns: str
) -> list[np.ndarray]:
    """Flatten each of the given list columns into a NumPy array."""
    return [
        pc.list_flatten(rows[column]).to_numpy(zero_copy_only=False)
        for column in columns
    ]


def get_source_blocks(rows: pa.Table, column: str) -> np.ndarray:
    """Return the ``block`` id for each element of a list column, aligned with ``flatten_list_columns``."""
    return np.repeat(
        rows["block"].to_numpy(), pc.list_value_length(rows[column]).to_numpy()
    )


def join_messages(blocks: DataFrame, messages: DataFrame) -> DataFrame:
    """Left join blocks to their ``messages``, concatenating each message column's lists per block.

    The merge hint forces the same shuffle of the blocks every time, so Spark can reuse it across several joins.
    """
    names = messages.drop("block").columns
    messages_by_block = messages.groupBy("block").agg(
        F.collect_list(F.struct(*names)).alias("inbox")
    )
    columns = (
        F.coalesce(F.flatten(f"inbox.{name}"), F.array()).alias(name) for name in names
    )
    return (
        blocks.select("block", "rows")
        .join(messages_by_block.hint("merge"), "block", "left")
        .select("block", "rows", *columns)
    )

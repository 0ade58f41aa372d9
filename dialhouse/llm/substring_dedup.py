"""Exact substring deduplication: remove passages that also occur in an earlier document, using suffix arrays.

Building one suffix array for a whole corpus would shuffle many times its size. Instead, suffixes are sharded
by anchor, which co-locates equal substrings, and are shuffled only if another document shares that anchor:

1. Materialize the rows as compressed blocks.
2. Aggregate anchor statistics per block and identify the shared anchors.
3. Deduplicate each block's segments with shared anchors and route them to the shards.
4. Sort each shard's suffixes and mark the substrings that also occur in a document with a smaller id.
5. Remove the marked substrings from each block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh32_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from dialhouse.llm.anchors import Segments, build_segments
from dialhouse.llm.arrays import (
    change_mask,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    unflatten_bytes,
    slice_by_size,
    concat_ranges,
)
from dialhouse.llm.blocks import (
    join_messages,
    flatten_list_columns,
    build_messages,
    get_source_blocks,
    materialize_blocks,
    unpack_blocks,
)
from dialhouse.llm.documents import NULL_ID_SENTINEL, with_positional_names, position
from dialhouse.llm.suffix_array import assign_substring_ids
from dialhouse.session import materialize

MATCH_BYTES = 50
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20

_LONG = pa.int64()
_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
_FLAGS = pa.list_(pa.bool_())
_SPANS_TYPE = pa.list_(pa.struct({"start": _LONG, "end": _LONG}))
_RESULT_SCHEMA = pa.schema(
    {"n_bytes": _LONG, "n_removed": _LONG, "spans": _SPANS_TYPE, "kept": pa.binary()}
)
_ANCHOR_STATS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": _LONG,
        "anchors": _INTS,
        "weights": _INTS,
        "in_several": _FLAGS,
    }
)
_SHARED_ANCHORS_SCHEMA = pa.schema(
    {"block": _LONG, "anchors": _LONGS, "crowded": _FLAGS, "weight": _LONG}
)
# A mark is a run of duplicate substrings or, if it has a source, a run that inherits the flags at that offset.
_MARKS_SCHEMA = pa.schema(
    {"block": _LONG, "starts": _INTS, "counts": _INTS, "sources": _INTS}
)
_SEGMENTS_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        *_MARKS_SCHEMA,
        ("owners", _LONGS),
        ("wordings", pa.binary()),
    ]
)
_NO_SOURCE = -1


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``docs`` with ``n_bytes``, ``n_removed``, the removed ``spans`` and the remaining bytes in ``kept``.

    A byte of UTF-8 text is removed if it lies in a substring of ``length`` bytes that also occurs in a document
    with a smaller id. Substrings are matched on the original input and never cross documents. ``spans`` are the
    maximal removed ranges, end-exclusive. ``kept`` is binary because a span may split a multi-byte character.

    Every row is returned. Null text is treated as empty and null ids sort last. Rows with the same id are not
    deduplicated against each other, and repeats within a document are preserved.

    Tasks process ``block_bytes`` of rows or about ``shard_bytes`` of segments at a time. Substrings of an anchor
    that would skew its shard are partitioned individually. Neither size affects the result.
    """
    if length < 8:
        raise ValueError(f"matches must have at least 8 bytes, not {length}")
    positional_df = with_positional_names(docs)
    text_index = position(docs, "text")
    added_schema = from_arrow_schema(_RESULT_SCHEMA)
    passthrough_indices = [
        i
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        [positional_df.schema[i] for i in passthrough_indices] + added_schema.fields
    )

    blocks_df = materialize_blocks(positional_df, text_index, block_bytes)
    steps = _DedupSteps(
        position(docs, "doc_id"),
        text_index,
        length,
        shard_bytes,
        _estimate_partition_count(blocks_df, "size", shard_bytes),
    )
    anchor_stats_df = blocks_df.mapInArrow(
        steps.tally_anchors, from_arrow_schema(_ANCHOR_STATS_SCHEMA)
    )
    shared_anchors_df = materialize(
        _apply_per_group(
            anchor_stats_df,
            "bucket",
            steps.buckets,
            steps.shared_anchors,
            _SHARED_ANCHORS_SCHEMA,
        )
    )

    num_shards = _estimate_partition_count(
        shared_anchors_df, "weight", shard_bytes / length
    )
    route_segments = partial(steps.deal, shards=num_shards)
    segments_df = join_messages(blocks_df, shared_anchors_df.drop("weight")).mapInArrow(
        route_segments, from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    marks_df = _apply_per_group(
        segments_df, "shard", num_shards, steps.find_repeats, _MARKS_SCHEMA
    )
    deduped_df = join_messages(blocks_df, marks_df).mapInArrow(
        partial(steps.cut, columns=passthrough_indices), output_schema
    )
    return deduped_df.toDF(
        *(docs.columns[i] for i in passthrough_indices), *added_schema.names
    )


def _estimate_partition_count(
    df: DataFrame, size_column: str, target_size: float
) -> int:
    return math.ceil((df.agg(F.sum(size_column)).first()[0] or 1) / target_size)


def _apply_per_group(
    df: DataFrame, key: str, num_groups: int, func: Callable, schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each group, assigning groups to partitions round-robin.

    Hash partitioning would put several large groups in the same task.
    """
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    grouped = df.repartitionById(num_partitions, key).groupBy(key)
    return grouped.applyInArrow(
        lambda group: pa.table(func(group)), from_arrow_schema(schema)
    )


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, indexed by group id."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


@dataclass(frozen=True)
class _SegmentRouter:
    """Builds shard messages from the segments of one block's ``text``, in chunks of ``step_bytes``."""

    block: int
    text: bytes
    ids: np.ndarray
    length: int
    shards: int
    step_bytes: int

    def deal(
        self, segments: Segments, split_segments: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Route one copy of each distinct segment to the shards and emit marks for the other copies.

        The canonical copy is the first occurrence with the smallest document id. With ``split_segments``, it is
        routed as individual substrings.
        """
        for chunk_slice in slice_by_size(
            segments.counts + self.length, self.step_bytes
        ):
            chunk = segments[chunk_slice]
            segment_texts = pa.array(
                self._wordings(chunk.starts, chunk.counts), pa.binary()
            )
            text_ids = segment_texts.dictionary_encode().indices.to_numpy()
            doc_ids = self.ids[chunk.rows]
            is_first_doc = doc_ids == _min_by_group(text_ids, doc_ids)[text_ids]
            sources = np.where(
                is_first_doc,
                _min_by_group(text_ids[is_first_doc], chunk.starts[is_first_doc])[
                    text_ids
                ],
                _NO_SOURCE,
            )
            is_canonical = sources == chunk.starts
            yield self._marks(chunk[~is_canonical], sources[~is_canonical])
            if split_segments:
                for substrings in self._single_strings(chunk[is_canonical]):
                    yield from self.deal(substrings)
            else:
                yield self._cargo(
                    chunk[is_canonical], segment_texts.filter(is_canonical)
                )

    def _wordings(self, starts: np.ndarray, counts: np.ndarray | int) -> list[bytes]:
        ends = starts + counts + self.length - 1
        return [
            self.text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def _single_strings(self, segments: Segments) -> Iterator[Segments]:
        """Split segments into one segment per substring, using the hash of the whole substring as its anchor."""
        for chunk_slice in slice_by_size(
            segments.counts * self.length, self.step_bytes
        ):
            chunk = segments[chunk_slice]
            starts = concat_ranges(chunk.starts, chunk.counts)
            anchors = np.fromiter(
                map(xxh32_intdigest, self._wordings(starts, 1)), np.int64
            )
            yield Segments(
                starts, np.ones_like(starts), chunk.rows.repeat(chunk.counts), anchors
            )

    def _marks(self, duplicates: Segments, sources: np.ndarray) -> pa.RecordBatch:
        """Merge adjacent duplicates into marks, routed to a dedicated pass-through shard with a negative id."""
        distances = np.where(sources == _NO_SOURCE, 0, duplicates.starts - sources)
        run_starts = np.flatnonzero(
            change_mask(distances)
            | (duplicates.starts != np.roll(duplicates.starts + duplicates.counts, 1))
        )
        marks = {
            "starts": duplicates.starts[run_starts],
            "counts": np.add.reduceat(duplicates.counts, run_starts),
        }
        shard_id = -1 - (xxh32_intdigest(self.block.to_bytes(8)) >> 1)
        return build_messages(
            _SEGMENTS_SCHEMA,
            np.full(len(run_starts), shard_id),
            block=self.block,
            sources=sources[run_starts],
            **marks,
        )

    def _cargo(self, segments: Segments, segment_texts: pa.Array) -> pa.RecordBatch:
        order = np.argsort(segments.anchors % self.shards, kind="stable")
        segments, (data, offsets) = segments[order], flatten_bytes(
            segment_texts.take(order)
        )
        shard_ids = segments.anchors % self.shards
        compressed = list(
            map(
                ZstdCompressor(level=1).compress,
                np.split(data, offsets[:-1][change_mask(shard_ids)])[1:],
            )
        )
        metadata = {
            "starts": segments.starts,
            "counts": segments.counts,
            "owners": self.ids[segments.rows],
        }
        return build_messages(
            _SEGMENTS_SCHEMA,
            shard_ids,
            block=self.block,
            wordings=compressed,
            **metadata,
        )


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side logic for steps 2 to 5. A weight is a size in units of ``length``, at least 1 per segment."""

    id_column: int
    text_column: int
    length: int
    shard_bytes: int
    buckets: int

    def tally_anchors(
        self, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct anchors, with their weights and whether they occur in multiple rows."""
        for block_id, rows, _ in unpack_blocks(blocks):
            segments = build_segments(
                *flatten_bytes(rows[self.text_column]), self.length, self.buckets
            )
            segments = segments[np.argsort(segments.anchors)]
            is_group_start = change_mask(segments.anchors)
            anchors = segments.anchors[is_group_start]
            group_ids = np.cumsum(is_group_start) - 1
            yield build_messages(
                _ANCHOR_STATS_SCHEMA,
                anchors >> 32,
                block=block_id,
                anchors=anchors.astype(np.int32),
                weights=np.bincount(
                    group_ids, 1 + segments.counts // self.length
                ).astype(np.int32),
                in_several=np.bincount(
                    group_ids[change_mask(segments.rows) & ~is_group_start],
                    minlength=len(anchors),
                )
                > 0,
            )

    def shared_anchors(self, anchor_stats: pa.Table) -> pa.RecordBatch:
        """Return each block's anchors that also occur in another row, flagging those that would skew a shard."""
        anchors, weights, in_multiple_rows = flatten_list_columns(
            anchor_stats, "anchors", "weights", "in_several"
        )
        _, group_ids, block_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        shared_indices = np.flatnonzero(
            in_multiple_rows | (block_counts > 1)[group_ids]
        )
        block_ids = get_source_blocks(anchor_stats, "anchors")[shared_indices]
        is_skewed = (
            np.bincount(group_ids, weights)[group_ids[shared_indices]] * self.length
            > self.shard_bytes / 4
        )
        # A skewed segment is shuffled as individual substrings, about length / 4 of them.
        shuffle_weights = weights[shared_indices] * np.where(
            is_skewed, self.length // 4, 1
        )
        return build_messages(
            _SHARED_ANCHORS_SCHEMA,
            block_ids,
            anchors=anchor_stats["bucket"][0].as_py() << 32
            | anchors[shared_indices].view(np.uint32).astype(np.int64),
            crowded=is_skewed,
            weight=np.add.reduceat(
                shuffle_weights, np.flatnonzero(change_mask(block_ids))
            ).tolist(),
        )

    def deal(
        self, blocks: Iterator[pa.RecordBatch], shards: int
    ) -> Iterator[pa.RecordBatch]:
        """Route each block's segments with shared anchors to the shards."""
        for block_id, rows, messages in unpack_blocks(blocks):
            (data, offsets), (shared_anchors, is_skewed) = flatten_bytes(
                rows[self.text_column]
            ), flatten_list_columns(messages, "anchors", "crowded")
            segments = build_segments(data, offsets, self.length, self.buckets)
            doc_ids = (
                rows[self.id_column]
                .cast(pa.int64())
                .fill_null(NULL_ID_SENTINEL)
                .to_numpy()
            )
            router = _SegmentRouter(
                block_id, data.tobytes(), doc_ids, self.length, shards, self.shard_bytes
            )
            for split_segments in (False, True):
                is_selected = pc.is_in(
                    segments.anchors,
                    pa.array(shared_anchors[is_skewed == split_segments]),
                )
                yield from router.deal(
                    segments[is_selected.to_numpy(zero_copy_only=False)], split_segments
                )

    def find_repeats(self, shard: pa.Table) -> pa.RecordBatch:
        """Sort the suffixes of a shard's distinct segments and mark substrings found in an earlier document."""
        if shard["shard"][0].as_py() < 0:
            return pa.concat_batches(shard.select(_MARKS_SCHEMA.names).to_batches())
        starts, counts, doc_ids = flatten_list_columns(
            shard, "starts", "counts", "owners"
        )
        text = b"".join(
            map(ZstdDecompressor().decompress, shard["wordings"].to_pylist())
        )
        segment_texts = unflatten_bytes(
            np.frombuffer(text, np.uint8), sizes_to_offsets(counts + self.length - 1)
        ).dictionary_encode()
        text_ids, (data, offsets) = segment_texts.indices.to_numpy(), flatten_bytes(
            segment_texts.dictionary
        )
        counts = np.diff(offsets) - self.length + 1
        min_doc_ids = _min_by_group(text_ids, doc_ids)

        suffixes = concat_ranges(offsets[:-1], counts)
        suffix_doc_ids = np.repeat(min_doc_ids, counts)
        substring_ids = assign_substring_ids(data, suffixes, self.length)
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffixes] = (
            _min_by_group(substring_ids, suffix_doc_ids)[substring_ids] < suffix_doc_ids
        )

        # In a segment's earliest document, mark only the duplicate runs. Elsewhere, mark all of it as one extra run.
        run_starts, run_ends = _find_true_runs(is_duplicate)
        run_offsets = np.searchsorted(run_starts, offsets)
        is_first_doc = doc_ids == min_doc_ids[text_ids]
        run_counts = np.where(is_first_doc, np.diff(run_offsets)[text_ids], 1)
        run_indices = concat_ranges(
            np.where(is_first_doc, run_offsets[text_ids], len(run_starts) + text_ids),
            run_counts,
        )
        return build_messages(
            _MARKS_SCHEMA,
            np.repeat(get_source_blocks(shard, "starts"), run_counts),
            starts=np.append(run_starts, offsets[:-1])[run_indices]
            + np.repeat(starts - offsets[text_ids], run_counts),
            counts=np.append(run_ends - run_starts, counts)[run_indices],
            sources=np.full(len(run_indices), _NO_SOURCE),
        )

    def cut(
        self, blocks: Iterator[pa.RecordBatch], columns: list[int]
    ) -> Iterator[pa.RecordBatch]:
        """Merge the marked substrings into spans and yield the rows with their remaining bytes."""
        for _, rows, messages in unpack_blocks(blocks):
            data, offsets = flatten_bytes(rows[self.text_column])
            starts, ends = _find_true_runs(
                self._repeats(
                    len(data),
                    *flatten_list_columns(messages, "starts", "counts", "sources"),
                )
            )
            ends = ends + self.length - 1
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            is_span_start = change_mask(row_indices) | (starts > np.roll(ends, 1))
            starts = starts[is_span_start]
            ends = ends[np.roll(is_span_start, -1)]
            row_indices = row_indices[is_span_start]

            run_lengths = np.diff(
                np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
            )
            remaining = data[
                np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            ]
            n_bytes = np.diff(offsets)
            n_removed = np.bincount(row_indices, ends - starts, len(rows)).astype(
                np.int64
            )
            spans = pa.StructArray.from_arrays(
                [starts - offsets[row_indices], ends - offsets[row_indices]],
                ["start", "end"],
            )
            spans = to_list_array(spans, np.searchsorted(starts, offsets))
            deduped_texts = unflatten_bytes(
                remaining, sizes_to_offsets(n_bytes - n_removed)
            )
            passthrough = rows.select(columns)
            added = pa.record_batch(
                [n_bytes, n_removed, spans, deduped_texts], _RESULT_SCHEMA
            )
            yield pa.record_batch(
                passthrough.columns + added.columns,
                passthrough.schema.names + added.schema.names,
            )

    def _repeats(
        self, size: int, starts: np.ndarray, counts: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte offsets in a block at which a duplicate substring starts."""
        is_duplicate = np.zeros(size, bool)
        is_direct = sources == _NO_SOURCE
        # Resolve sources twice: a source may have been split into substrings that have sources of their own.
        for mark_indices in map(np.flatnonzero, (is_direct, ~is_direct, ~is_direct)):
            for chunk in (
                mark_indices[chunk_slice]
                for chunk_slice in slice_by_size(
                    counts[mark_indices], self.shard_bytes // 8
                )
            ):
                values = (
                    True
                    if is_direct[chunk[0]]
                    else is_duplicate[concat_ranges(sources[chunk], counts[chunk])]
                )
                is_duplicate[concat_ranges(starts[chunk], counts[chunk])] = values
        return is_duplicate

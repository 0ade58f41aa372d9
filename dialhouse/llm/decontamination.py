"""Benchmark decontamination: detect test-set overlap in training documents and remove the spans or documents."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    sliding_uint64,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from dialhouse.llm.documents import (
    annotate,
    unpack_extra_columns,
    pack_extra_columns,
    broadcast_object,
)
from dialhouse.llm.words import Words
from dialhouse.session import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many words matches the benchmark.
WORDS_PER_HIT = 20
# Bytes of benchmark text per broadcast. The window index takes about twenty times as much memory.
BENCHMARK_BYTES_PER_PASS = 4 << 20

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_PREFILTER_BITS = 23


def _hash_windows(words: Words, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length up to ``max_length`` with the rolling hashes of all windows of that length.

    Only a word's size and its first and last eight bytes are hashed. This is safe because matches are verified.
    """
    data, offsets = flatten_bytes(words.spellings)
    blocks = sliding_uint64(data)
    pad_bits = (8 * (8 - np.minimum(words.sizes, 8))).astype(np.uint64)
    prefix = blocks[offsets[:-1]] << pad_bits
    suffix = blocks[np.maximum(offsets[1:] - 8, offsets[:-1])] << pad_bits
    hashes = word_hashes = mix64(mix64(prefix + words.sizes.astype(np.uint64)) + suffix)
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[length:]


def _build_ngrams(words: Words, starts: np.ndarray, length: int) -> pa.LargeBinaryArray:
    columns = (words.spellings.take(starts + shift) for shift in range(length))
    return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))


class _WindowSet:
    """Distinct benchmark windows of one length, sorted by hash, with their text and source items."""

    def __init__(
        self, hashes: np.ndarray, ngrams: pa.LargeBinaryArray, items: np.ndarray
    ):
        hash_order = np.argsort(hashes)
        encoded = ngrams.take(hash_order).dictionary_encode()
        window_ids = encoded.indices.to_numpy()
        window_order = hash_order[np.argsort(window_ids)]
        self.phrases = encoded.dictionary
        self.items = items[window_order]
        self.item_offsets = sizes_to_offsets(np.bincount(window_ids))
        self.hashes = hashes[window_order[self.item_offsets[:-1]]]
        # Prefilter on the leading hash bits to reject nearly all non-matches without a binary search.
        self._shift = np.uint64(64 - min(_PREFILTER_BITS, len(hashes).bit_length() + 6))
        self._sieve = np.zeros(1 << (64 - int(self._shift)), bool)
        self._sieve[self.hashes >> self._shift] = True

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``hashes`` and ids of the windows with the same hash."""
        indices = np.flatnonzero(self._sieve[(hashes >> self._shift).view(np.int64)])
        low, high = (
            np.searchsorted(self.hashes, hashes[indices], side)
            for side in ("left", "right")
        )
        return np.repeat(indices, high - low), concat_ranges(low, high - low)

    def items_of(self, window_ids: np.ndarray) -> np.ndarray:
        window_ids = np.unique(window_ids)
        starts = self.item_offsets[window_ids]
        return np.unique(
            self.items[
                concat_ranges(starts, self.item_offsets[window_ids + 1] - starts)
            ]
        )


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, window)
        self.item_ids = items["item_id"].to_pylist()
        self.by_length = {}
        for length, hashes in _hash_windows(words, window):
            if len(item_indices := np.flatnonzero(lengths == length)):
                counts = words.counts[item_indices] - length + 1
                starts = concat_ranges(words.offsets[item_indices], counts)
                ngrams = _build_ngrams(words, starts, length)
                self.by_length[length] = _WindowSet(
                    hashes[starts], ngrams, np.repeat(item_indices, counts)
                )

    def find(self, words: Words) -> tuple[dict[int, list], dict[int, set]]:
        """Return the matched spans and benchmark item ids, both keyed by row index."""
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        word_rows = words.owners
        for length, hashes in _hash_windows(words, max(self.by_length, default=0)):
            if length not in self.by_length:
                continue
            window_set = self.by_length[length]
            starts, window_ids = window_set.candidates(hashes)
            same_text = pc.equal(
                _build_ngrams(words, starts, length),
                window_set.phrases.take(window_ids),
            )
            is_match = same_text.to_numpy(zero_copy_only=False) & (
                word_rows[starts] == word_rows[starts + length - 1]
            )
            starts, window_ids = starts[is_match], window_ids[is_match]
            for run_start, run_length in zip(
                *find_runs(change_mask(word_rows[starts]))
            ):
                row_slice, row = (
                    slice(run_start, run_start + run_length),
                    word_rows[starts[run_start]],
                )
                spans[row] += _build_spans(words, row, starts[row_slice], length)
                item_ids[row].update(
                    self.item_ids[item]
                    for item in window_set.items_of(window_ids[row_slice])
                )
        return spans, item_ids


def _build_spans(
    words: Words, row: int, starts: np.ndarray, length: int
) -> list[list[int]]:
    run_starts, run_lengths = find_runs(np.diff(starts, prepend=-length - 1) > length)
    first_word = starts[run_starts]
    last_word = starts[run_starts + run_lengths - 1] + length - 1
    row_offset = words.offsets[row]
    byte_offsets = [
        words.starts[first_word],
        words.starts[last_word] + words.sizes[last_word],
    ]
    return np.stack(
        [first_word - row_offset, last_word + 1 - row_offset, *byte_offsets], 1
    ).tolist()


def _merged(spans: list[list[int]]) -> list[tuple[int, ...]]:
    merged = []
    for first_word, end_word, start, end in sorted(spans):
        if merged and first_word <= merged[-1][1]:
            first_word, prev_end_word, start, prev_end = merged.pop()
            end_word = max(end_word, prev_end_word)
            end = max(end, prev_end)
        merged.append((first_word, end_word, start, end))
    return merged


def _add_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Merge matches against ``items`` into each document's ``spans`` and ``item_ids``."""
    benchmark_index = broadcast_object(
        docs.sparkSession, _BenchmarkIndex(items.toArrow(), window)
    )

    def scan(texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray) -> list:
        words = Words.of(texts)
        new_spans, new_ids = benchmark_index.value.find(words)
        existing_spans = (
            [list(span.values()) for span in row_spans]
            for row_spans in spans.to_pylist()
        )
        return [
            words.counts,
            [
                _merged(row_spans + new_spans[row])
                for row, row_spans in enumerate(existing_spans)
            ],
            [
                sorted(new_ids[row].union(ids) - {None})
                for row, ids in enumerate(item_ids.to_pylist())
            ],
        ]

    return annotate(
        docs,
        scan,
        f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>",
        ("text", "spans", "item_ids"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Detect benchmark overlap, adding ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is an n-gram of ``window`` consecutive
    ``Words`` from an item, or the whole item if it is shorter. A hit is a document word inside a matching window.
    ``spans`` holds the maximal runs of hits as end-exclusive word and byte offsets. ``item_ids`` holds the
    distinct ids of the matched items as sorted strings. A document is contaminated if at least one in
    ``words_per_hit`` words is a hit.

    Null or empty text has no words, in either table. Items with a null id produce hits but are omitted from
    ``item_ids``. Each row is scanned in full, independently of the others.

    Windows are broadcast as a hash set and each match is verified against the window's text, so documents are
    never shuffled. A benchmark larger than ``bytes_per_pass`` is hash-partitioned, with one pass per partition.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    n_passes = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bytes_per_pass
    )
    docs = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for pass_index in range(n_passes):
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_index
        )
        docs = _add_hits(materialize(docs) if pass_index else docs, pass_items, window)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return docs.withColumns(
        {
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words")),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the uncontaminated documents unchanged. ``options`` are passed to ``find_contamination``."""
    return unpack_extra_columns(
        find_contamination(pack_extra_columns(docs), benchmark, **options).filter(
            "NOT contaminated"
        )
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return all documents with their matched spans removed. ``options`` are passed to ``find_contamination``."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
        cleaned_texts = []
        for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
            gaps = zip(
                [0, *(span["end"] for span in row_spans)],
                [*(span["start"] for span in row_spans), len(text)],
            )
            cleaned_texts.append(
                b"".join(text[start:end] for start, end in gaps) if row_spans else None
            )
        return [cleaned_texts]

    annotated = annotate(
        find_contamination(pack_extra_columns(docs), benchmark, **options),
        remove_spans,
        "rest binary",
        ("text", "spans"),
    )
    return unpack_extra_columns(
        annotated.withColumn("text", F.coalesce(F.col("rest").cast("string"), "text"))
    )

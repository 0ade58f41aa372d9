"""Exact top-k BM25 search over a sharded inverted index. Each shard is searched separately using global statistics."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from dialhouse.llm.documents import (
    NULL_ID_SENTINEL,
    SLICE_BYTES,
    id_nulls_last,
    text_blocks,
    text_slices,
)
from dialhouse.llm.wand import BlockMaxIndex, top_k_indices
from dialhouse.llm.words import Words
from dialhouse.operators.joins import join_skewed
from dialhouse.session import materialize, session_settings

K1, B = 1.2, 0.75
SHARD_BYTES = 20 << 20
# Queries are grouped into blocks of about this many terms before the cross join with the shards.
QUERY_BLOCK_TERMS = 1 << 20
# Term scores are rounded up to a multiple of this, so identical documents tie even across shards.
_SCORE_UNIT = 2.0**-34

# One row per shard. Term t occurs in sizes[t] of its documents; postings and frequencies are packed int32 arrays.
_SHARD_SCHEMA = (
    "documents long, words long, ids array<long>, lengths array<long>,"
    " terms array<binary>, sizes array<long>, postings binary, frequencies binary"
)
# Spark reads thousands of rows per batch, but never across row groups, so flush the row group after each large row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
}
# One row per query block.
# Query q uses the next sizes[q] entries of `numbers`, which are indices into `terms` and `rarities` (IDF values).
_QUERY_BLOCK_SCHEMA = (
    "number int, query_ids array<long>, sizes array<long>, numbers array<int>, times array<int>,"
    " terms array<binary>, rarities array<double>"
)
# Top-k results for a small group of queries, flattened in row-major order. Unused slots have a score of zero.
_RANKING_SCHEMA = (
    "first_query long, query_ids array<long>, ids array<long>, scores array<double>"
)
_QUERIES_PER_RANKING = 64
# Shards are coalesced into just enough partitions to give each core this many tasks.
_TASKS_PER_CORE = 8

# Ids and scores of the top-k documents, one row per query.
_TopK = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Postings:
    """Sparse term frequencies: ``terms[numbers[n]]`` occurs ``frequencies[n]`` times in text ``rows[n]``."""

    terms: pa.Array
    numbers: np.ndarray
    rows: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Postings":
        words = Words.of(pc.utf8_lower(texts))
        encoded = words.spellings.dictionary_encode()
        pairs, counts = np.unique(
            words.owners << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        term_ids, rows, counts = (
            values.astype(np.int32) for values in (pairs, pairs >> 32, counts)
        )
        return cls(
            encoded.dictionary.cast(pa.binary()), term_ids, rows, counts, words.counts
        )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Materialize a full-text inverted index without a shuffle, one row per roughly ``shard_bytes`` of text.

    Terms are the ``Words`` of the lowercased text. Every input row is a document, even if its id is duplicated or
    null. Null and empty texts count towards corpus statistics but match nothing. Other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_shard, text_blocks(batches, "text", shard_bytes))

    texts = docs.select(
        id_nulls_last().alias("id"), F.make_valid_utf8("text").alias("text")
    )
    return materialize(
        texts.mapInArrow(index_partition, _SHARD_SCHEMA),
        options=_LARGE_ROW_PARQUET_OPTIONS,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = K1,
    b: float = B,
    block_terms: int = QUERY_BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents per ``(query_id, text)`` as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Each query word contributes ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b *
    length / mean length))``. Ties are broken by id, nulls last. Only documents that share a term with the query
    are returned, so a query without words produces no rows. Query rows with the same id are combined into one
    query; rows with a null id are ignored.

    The query set can be as large as the corpus. Query blocks are cross joined with the shards. Each task holds one
    block in memory, processes its shards one at a time, and emits only the top ``k`` per query across those shards.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    num_docs, num_words = (
        total or 1 for total in index.agg(F.sum("documents"), F.sum("words")).first()
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["shard"], batch["block"])
        )
        for _, block_pairs in groupby(pairs, lambda pair: pair[1]["number"].as_py()):
            top_k = None
            for shard, block in block_pairs:
                top_k = _update_top_k(
                    top_k, shard, block, k, k1, b, num_words / num_docs
                )
            yield _build_ranking_batch(*_to_numpy_arrays(block, "query_ids"), top_k)

    def merge_rankings(rankings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merged(rankings, k)

    blocks, num_blocks = _build_query_blocks(index, queries, num_docs, block_terms)
    num_tasks = _TASKS_PER_CORE * index.sparkSession.sparkContext.defaultParallelism
    shards = index.coalesce(math.ceil(num_tasks / num_blocks)).select(
        F.struct("*").alias("shard")
    )
    shard_block_pairs = shards.join(
        blocks.select(F.struct("*").alias("block")).hint("shuffle_replicate_nl")
    )
    with session_settings(
        index.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        rankings = materialize(
            shard_block_pairs.mapInArrow(rank_partition, _RANKING_SCHEMA)
        )
    merged = rankings.groupBy("first_query").applyInArrow(
        merge_rankings, "query_id long, rank long, doc_id long, score double"
    )
    return merged.withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID_SENTINEL)))


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, [0, len(values)])


def _build_shard(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Build one shard. Sorting documents by length groups similar impacts, which keeps block-max bounds tight."""
    parts = [_Postings.of(batch["text"]) for batch in slices]
    ids = np.concatenate([batch["id"] for batch in slices])
    lengths = np.concatenate([part.lengths for part in parts])
    length_order = np.argsort(lengths, kind="stable")
    terms = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    term_mappings = np.split(
        terms.indices.to_numpy(), np.cumsum([len(part.terms) for part in parts])
    )
    row_mappings = np.split(
        np.argsort(length_order).astype(np.int32),
        np.cumsum([len(batch) for batch in slices]),
    )
    term_ids = np.concatenate(
        [mapping[part.numbers] for mapping, part in zip(term_mappings, parts)]
    )
    rows = np.concatenate(
        [mapping[part.rows] for mapping, part in zip(row_mappings, parts)]
    )
    order = np.argsort(term_ids.astype(np.int64) << 32 | rows)
    return pa.record_batch(
        {
            "documents": [len(ids)],
            "words": [lengths.sum()],
            "ids": _to_single_list_array(ids[length_order]),
            "lengths": _to_single_list_array(lengths[length_order]),
            "terms": _to_single_list_array(terms.dictionary),
            "sizes": _to_single_list_array(np.bincount(term_ids)),
            "postings": [rows[order].tobytes()],
            "frequencies": [
                np.concatenate([part.frequencies for part in parts])[order].tobytes()
            ],
        }
    )


def _build_query_blocks(
    index: DataFrame, queries: DataFrame, num_docs: int, block_terms: int
) -> tuple[DataFrame, int]:
    """Return blocks of the query terms found in the index, with their counts and global IDF, and the block count.

    Each block gets its own partition, because the cross join holds an entire partition of blocks in memory.
    """
    texts = queries.selectExpr(
        "bigint(query_id) AS query_id", "make_valid_utf8(text) AS text"
    ).dropna()
    query_terms = materialize(
        texts.mapInArrow(_extract_query_terms, "query_id long, term binary, times int")
    )
    shard_terms = index.select(F.inline(F.arrays_zip("terms", "sizes"))).toDF(
        "term", "size"
    )
    doc_freqs = shard_terms.groupBy("term").agg(F.sum("size").alias("df"))
    idf = F.log1p((num_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    num_blocks = math.ceil(max(query_terms.count(), 1) / block_terms)
    block_id = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).cast("int")
    blocks = (
        join_skewed(
            query_terms.groupBy("query_id", "term").agg(
                F.sum("times").cast("int").alias("times")
            ),
            doc_freqs,
            "term",
        )
        .select(
            block_id.alias("block"), "query_id", "term", "times", idf.alias("rarity")
        )
        .groupBy("block")
        .applyInArrow(_pack_query_block, _QUERY_BLOCK_SCHEMA)
    )
    return (
        materialize(blocks, options=_LARGE_ROW_PARQUET_OPTIONS).repartitionById(
            num_blocks, "number"
        ),
        num_blocks,
    )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        postings = _Postings.of(batch["text"])
        columns = [
            batch[0].take(postings.rows),
            postings.terms.take(postings.numbers),
            postings.frequencies,
        ]
        yield pa.record_batch(columns, ["query_id", "term", "times"])


def _pack_query_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("query_id")
    query_ids, query_sizes = np.unique(rows["query_id"].to_numpy(), return_counts=True)
    terms = rows["term"].combine_chunks().dictionary_encode()
    idfs = np.zeros(len(terms.dictionary))
    idfs[terms.indices.to_numpy()] = rows["rarity"].to_numpy()
    columns = [
        query_ids,
        query_sizes,
        terms.indices,
        rows["times"].to_numpy(),
        terms.dictionary,
        idfs,
    ]
    names = ["number", "query_ids", "sizes", "numbers", "times", "terms", "rarities"]
    return pa.table([rows["block"][:1], *map(_to_single_list_array, columns)], names)


def _to_numpy_arrays(row: pa.StructScalar, *names: str) -> list[np.ndarray]:
    return [row[name].values.to_numpy() for name in names]


def _update_top_k(
    top_k: _TopK | None,
    shard: pa.StructScalar,
    block: pa.StructScalar,
    k: int,
    k1: float,
    b: float,
    mean_length: float,
) -> _TopK:
    """Search one shard for each query in a block and merge the results with the running ``top_k``."""
    doc_ids, lengths, list_sizes = _to_numpy_arrays(shard, "ids", "lengths", "sizes")
    query_ids, query_sizes, term_ids, query_tf, idfs = _to_numpy_arrays(
        block, "query_ids", "sizes", "numbers", "times", "rarities"
    )
    # Load posting lists only for the block's terms. Terms missing from the shard get an empty list.
    shard_term_ids = (
        pc.index_in(block["terms"].values, shard["terms"].values)
        .fill_null(len(list_sizes))
        .to_numpy()
    )
    starts = sizes_to_offsets(list_sizes)[shard_term_ids]
    list_sizes = np.append(list_sizes, 0)[shard_term_ids]
    indices = concat_ranges(starts, list_sizes)
    postings, tf = (
        np.frombuffer(shard[name].as_buffer(), np.int32)[indices]
        for name in ("postings", "frequencies")
    )
    impacts = tf / (tf + (k1 * (1 - b + b * lengths / mean_length))[postings])
    impacts *= np.repeat(idfs * (k1 + 1) / _SCORE_UNIT, list_sizes)
    index = BlockMaxIndex(
        doc_ids, sizes_to_offsets(list_sizes), postings, np.ceil(impacts, out=impacts)
    )

    queries = (
        (term_ids[start:end], query_tf[start:end])
        for start, end in pairwise(sizes_to_offsets(query_sizes))
    )
    ids = np.zeros((len(query_ids), k), np.int64)
    scores = np.zeros((len(query_ids), k))
    thresholds = top_k[1][:, -1] / _SCORE_UNIT if top_k else None
    for row, (hit_ids, quantized_scores) in enumerate(
        index.search(queries, k, thresholds)
    ):
        ids[row, : len(hit_ids)], scores[row, : len(hit_ids)] = (
            hit_ids,
            quantized_scores * _SCORE_UNIT,
        )
    return _merge_top_k(top_k, (ids, scores), k)


def _merge_top_k(top_k: _TopK | None, candidates: _TopK, k: int) -> _TopK:
    ids, scores = map(np.hstack, zip(top_k, candidates)) if top_k else candidates
    order = top_k_indices(scores, ids, k)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _build_ranking_batch(query_ids: np.ndarray, top_k: _TopK) -> pa.RecordBatch:
    offsets = np.append(
        np.arange(0, len(query_ids), _QUERIES_PER_RANKING), len(query_ids)
    )
    matrices = (
        to_list_array(values.ravel(), values.shape[1] * offsets) for values in top_k
    )
    columns = [query_ids[offsets[:-1]], to_list_array(query_ids, offsets), *matrices]
    return pa.record_batch(columns, ["first_query", "query_ids", "ids", "scores"])


def _merged(rankings: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Merge the partial rankings for one group of queries into the global top ``k``."""
    top_k = None
    for ranking in (row for batch in rankings for row in batch.to_struct_array()):
        query_ids, ids, scores = _to_numpy_arrays(ranking, "query_ids", "ids", "scores")
        top_k = _merge_top_k(top_k, (ids.reshape(-1, k), scores.reshape(-1, k)), k)
    ids, scores = top_k
    query_indices, ranks = hit_indices = np.nonzero(scores)
    columns = [
        query_ids[query_indices],
        ranks + 1,
        ids[hit_indices],
        scores[hit_indices],
    ]
    return pa.record_batch(columns, ["query_id", "rank", "doc_id", "score"])

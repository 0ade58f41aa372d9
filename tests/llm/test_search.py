import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from dialhouse.llm.arrays import sizes_to_offsets
from dialhouse.llm.search import build_index, search
from dialhouse.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    with_conflicting_columns,
)


def count_terms(text):
    return Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def brute_force(rows, queries, k):
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    query_terms = defaultdict(Counter)
    avg_doc_length = sum(terms.total() for _, terms in docs) / len(docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.log1p((len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs.items()
    }
    for query_id, text in queries:
        query_terms[query_id] += count_terms(text)
    for query_id in sorted(query_terms.keys() - {None}):
        scored = []
        for doc_id, terms in docs:
            length_norm = 1.2 * (0.25 + 0.75 * terms.total() / avg_doc_length)
            score = math.fsum(
                query_terms[query_id][term]
                * idf[term]
                * 2.2
                * terms[term]
                / (terms[term] + length_norm)
                for term in query_terms[query_id].keys() & terms.keys()
            )
            scored += [(-score, doc_id is None, doc_id)] if score else []
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, doc_id, pytest.approx(-score, rel=1e-9)


def make_queries(spark, queries):
    return make_documents(spark, queries).toDF("query_id", "text")


@pytest.mark.parametrize(
    "shard_bytes, block_terms", [(1 << 25, 1 << 20), (20_000, 4000)]
)
def test_matches_brute_force_regardless_of_sharding(spark, shard_bytes, block_terms):
    rng = random.Random(9)
    rows = [
        (n, prose(rng, rng.randint(1, 120)) if n % 9 else "a tie of an id")
        for n in range(400, 0, -1)
    ] + EDGE_CASE_ROWS
    queries = (
        rows[::4]
        + EDGE_CASE_ROWS
        + [(1000, "TIE"), (1001, "unheard"), (1002, "without")]
    )
    index = build_index(
        with_conflicting_columns(make_documents(spark, rows), "id", "terms"),
        shard_bytes,
    )
    result = search(
        index,
        with_conflicting_columns(make_queries(spark, queries), "term", "score"),
        k=5,
        block_terms=block_terms,
    )
    assert list(map(tuple, result.orderBy("query_id", "rank").collect())) == list(
        brute_force(rows, queries, 5)
    )


def test_task_receives_one_query_block_and_one_shard_at_a_time(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(n, prose(rng, 40)) for n in range(60)]
    index = build_index(make_documents(spark, rows), shard_bytes=1000)
    pair_count = spark.sparkContext.accumulator(0)
    violation_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(index).mapInArrow

    def track_batches(batches):
        blocks = set()
        for batch in batches:
            if "shard" in batch.schema.names:
                blocks.update(block["query_ids"][0].as_py() for block in batch["block"])
                pair_count.add(len(batch))
                violation_count.add(len(batch) > 1 or len(blocks) > 1)
            yield batch

    def spy_map_in_arrow(df, function, schema):
        return original_map_in_arrow(
            df, lambda batches: function(track_batches(batches)), schema
        )

    monkeypatch.setattr(type(index), "mapInArrow", spy_map_in_arrow)
    result = search(index, make_queries(spark, rows[::3]), k=3, block_terms=150)
    assert sorted(map(tuple, result.collect())) == list(brute_force(rows, rows[::3], 3))
    assert pair_count.value > index.count()
    assert violation_count.value == 0


def test_large_shards_are_written_to_separate_row_groups(spark):
    text_expr = "array_join(transform(sequence(1, 40000), n -> md5(concat(id, '-', n))), ' ') AS text"
    (file,) = build_index(
        spark.range(0, 3, 1, 1).selectExpr("id AS doc_id", text_expr), shard_bytes=1
    ).inputFiles()
    metadata = pq.read_metadata(file)
    assert (metadata.num_rows, metadata.num_row_groups) == (3, 3)


def test_min_score_threshold_is_inclusive():
    index = BlockMaxIndex(
        np.arange(4), np.array([0, 4]), np.arange(4), np.array([5.0, 7.0, 9.0, 7.0])
    )
    ((top_docs, _),) = index.search([(np.array([0]), np.array([1]))], 10, [7])
    assert top_docs.tolist() == [2, 1, 3]


def test_prunes_most_documents_without_scoring():
    rng = np.random.default_rng(9)
    term_probs = np.array([0.9, 0.5, 0.3, 0.02, 0.01, 0.01])
    impacts = rng.uniform(0.5, 2, (6, 5001)) * (
        rng.random((6, 5001)) < term_probs[:, None]
    )
    impacts = np.ceil(impacts * -np.log(term_probs)[:, None] * 2**30)
    query_term_freqs, (terms, postings) = np.array([1, 2, 1, 1, 3, 1]), np.nonzero(
        impacts
    )
    index = BlockMaxIndex(
        np.arange(5001),
        sizes_to_offsets(np.bincount(terms)),
        postings,
        impacts[terms, postings],
    )
    ((top_docs, _),) = index.search([(np.arange(6), query_term_freqs)], 10)
    assert top_docs.tolist() == np.argsort(-query_term_freqs @ impacts)[:10].tolist()
    assert index.scored < 250


def test_empty_index_or_queries_return_no_rows(spark):
    assert (
        search(
            build_index(make_documents(spark, [])), make_queries(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        search(
            build_index(make_documents(spark, [(1, "a")])), make_queries(spark, [])
        ).collect()
        == []
    )


def test_handles_shard_without_terms(spark):
    index = build_index(make_documents(spark, [(1, None), (2, "a")]), shard_bytes=1)
    assert [
        row.doc_id for row in search(index, make_queries(spark, [(1, "a")])).collect()
    ] == [2]

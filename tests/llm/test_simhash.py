import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dialhouse.llm.gray_index import GrayIndex, compute_gray_ranks, build_spanning_edges
from dialhouse.llm.simhash import drop_near_duplicates, near_duplicate_components
from dialhouse.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[n : n + 4]), 42)
        for n in range(max(len(words) - 3, 1))
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups |= dict.fromkeys(merged := groups[src] | groups[dst], merged)
    return groups


def close_pairs(values, max_distance=4):
    return [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(rng, size):
    centres = [rng.getrandbits(64) for _ in range(6)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(size)
    )
    return np.array(
        sorted({rng.choice(centres) ^ mask for mask in flip_masks}), np.uint64
    )


def test_gray_ranks_invert_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert (compute_gray_ranks(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("size", [0, 1, 2, 17, 1500])
def test_index_finds_exactly_the_pairs_within_hamming_distance(size):
    values = make_clustered_fingerprints(random.Random(size), size)
    values = values[np.argsort(compute_gray_ranks(values))]
    batches = GrayIndex(values).close_pairs(np.full(len(values), len(values)), 4)
    actual = [pair for batch in batches for pair in zip(*batch)]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1)))
    )


def test_splitting_oversized_groups_preserves_connected_components(spark):
    values = make_clustered_fingerprints(random.Random(4), 600).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        edges = build_spanning_edges(fingerprints, 4, group_limit=30).collect()
    assert components(values, edges) == components(values, close_pairs(values))


def test_components_and_deduplicated_documents_match_brute_force(spark):
    rng, rows = random.Random(4), list(EDGE_CASE_ROWS)
    for cluster in range(8):
        words = prose(rng, 300).split()
        for revision in range(8):
            words[rng.randrange(300)] = "ÉDITED"
            rows.append(
                (revision * 37 % 8 * 10 + cluster, rng.choice(" \n\x0b").join(words))
            )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = components(fingerprints, close_pairs(fingerprints))
    component_ids = {group: None for group in groups.values()}
    id_fingerprint_pairs = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for doc_id, value in sorted(id_fingerprint_pairs, reverse=True):
        component_ids[groups[value]] = doc_id

    docs = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "document", "row"
    )
    actual = [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in near_duplicate_components(docs).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (row[0], value, component_ids[groups[value]])
        for row, value in zip(rows, fingerprints)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated.select("doc_id").collect()) == sorted_rows(
        (component_id,) for component_id in component_ids.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(make_documents(spark, [])).collect() == []

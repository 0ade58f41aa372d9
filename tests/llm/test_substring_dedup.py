import random
import re

import numpy as np
import pytest
from pyspark import TaskContext

from dialhouse.llm.substring_dedup import remove_repeated_substrings
from dialhouse.llm.suffix_array import COVER, PERIOD, SuffixSorter, assign_substring_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)

NOISE = bytes(random.Random(7).choices(b"\x00a\xff", k=200))
TEXTS = [
    b"",
    b"x",
    b"\x00" * 300,
    b"ab" * 200,
    NOISE * 3 + b"!" + NOISE[:150],
    b"a" * PERIOD + b"\x00" * PERIOD,
]


def brute_force(rows, length):
    ranked = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for rank, text in sorted(ranked, reverse=True):
        min_rank_by_substring |= {
            text[start : start + length]: rank
            for start in range(len(text) - length + 1)
        }
    for (doc_id, _), (rank, text) in zip(rows, ranked):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_rank_by_substring[text[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), len(text) - len(deduplicated), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], deduplicated


def test_difference_cover_generates_all_residues():
    assert {(left - right) % PERIOD for left in COVER for right in COVER} == set(
        range(PERIOD)
    )


@pytest.mark.parametrize("size", [40, 10_000])
@pytest.mark.parametrize("text", TEXTS, ids=len)
def test_concatenated_buckets_match_naive_suffix_array(text, size):
    data = np.frombuffer(text, np.uint8)
    buckets = list(SuffixSorter(data).buckets(np.arange(len(text)), size))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= 2 * size

    substrings = [text[start : start + 50] for start in range(len(text) - 49)]
    substring_ids = assign_substring_ids(data, np.arange(len(substrings)), 50, size)
    assert substring_ids.tolist() == list(
        map(sorted(set(substrings)).index, substrings)
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 3000, "shard_bytes": 8000},
        {"length": 9, "block_bytes": 9000},
    ],
    ids=str,
)
def test_matches_brute_force(spark, options):
    rng = random.Random(7)
    passages = [prose(rng, size) for size in (6, 8, 9, 10, 12, 40, 200)] + [
        "a" * 400,
        "né" * 90,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (905, EDGE_CASE_ROWS[1][1]),
        (906, EDGE_CASE_ROWS[-1][1][300_000:340_000]),
        (907, "a" * 40_000),
    ]
    rows += [
        (910, "0123456789" * 5),
        (911, "0123456789" * 5),
        (912, "0123456789" * 5),
        (913, ("0123456789" * 5)[1:]),
    ]
    for _ in range(120):
        parts = [
            rng.choice([prose(rng, 5), passage[rng.randrange(9) :]])
            for passage in rng.choices(passages, k=4)
        ]
        rows.append((rng.randrange(100), rng.choice(["", " "]).join(parts)))
    result = remove_repeated_substrings(
        with_conflicting_columns(make_documents(spark, rows), "block", "Kept"),
        **options,
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(
        brute_force(rows, options.get("length", 50))
    )
    assert sorted_rows(row[:4] for row in result) == sorted_rows(
        (*row, "mine", "mine") for row in rows
    )


def test_handles_self_overlapping_and_high_frequency_substrings(spark):
    rng = random.Random(1)
    rows = [(1, "ab" * 30), (2, "ab" * 40_000), (3, "cd" * 40_000), (4, "cd" * 30)]
    rows += [
        (n, f"{prose(rng, 3)} a notice of forty bytes on every page {prose(rng, 3)}")
        for n in range(5, 600)
    ]
    result = remove_repeated_substrings(make_documents(spark, rows), shard_bytes=60_000)
    actual = result.select("doc_id", "n_bytes", "n_removed").collect()
    assert sorted_rows(actual) == sorted_rows(row[:3] for row in brute_force(rows, 50))


def test_task_retries_do_not_change_result(spark):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    rows = [
        (doc_id, f"{doc_id} {prose(random.Random(doc_id % 7), 30)}")
        for doc_id in range(60)
    ]
    docs = make_documents(spark, rows)
    result = remove_repeated_substrings(
        docs.mapInArrow(fail_first_attempt_after_last_batch, docs.schema),
        block_bytes=1000,
    )
    actual = result.select("doc_id", "n_bytes", "n_removed").collect()
    assert sorted_rows(actual) == sorted_rows(row[:3] for row in brute_force(rows, 50))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, "x" * 60), (1, "x" * 60)]], ids=str
)
def test_removes_nothing_without_cross_document_duplicates(spark, rows):
    assert [
        row.n_removed
        for row in remove_repeated_substrings(make_documents(spark, rows)).collect()
    ] == [0] * len(rows)

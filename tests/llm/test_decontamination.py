import random
import re

import pytest

from dialhouse.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 900])
def test_matches_brute_force_with_single_or_multiple_passes(spark, bytes_per_pass):
    rng = random.Random(8)
    items = [(n, prose(rng, rng.choice([1, 2, 12, 13, 14, 40]))) for n in range(25)]
    items += [
        items[3],
        (99, items[4][1]),
        (None, "another TEXT"),
        (50, None),
        (51, "?!"),
        (52, "word9972 word0"),
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(150):
        excerpts = [
            rng.choice(items[:25])[1].split()[rng.choice([0, 0, 1, 9]) :]
            for _ in range(rng.randrange(3))
        ]
        passages = [
            rng.choice([" ", ",\n"]).join(words).replace("a", "A") for words in excerpts
        ]
        rows.append(
            (doc_id, " ".join([prose(rng, rng.choice([0, 5, 400])), *passages]))
        )
    result = find_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        bytes_per_pass=bytes_per_pass,
    )
    actual = result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert sorted_rows(actual.collect()) == sorted_rows(brute_force(rows, items))


def test_no_false_matches_from_hash_collisions_or_across_document_boundaries(spark):
    benchmark = make_benchmark(
        spark, [(1, "abcdefgh1stuvwxyz"), (2, "abcdefgh2stuvwxyz"), (3, "one two")]
    )
    docs = make_documents(
        spark, [(1, "abcdefgh3stuvwxyz one"), (2, "two abcdefgh2stuvwxyz")]
    ).coalesce(1)
    assert sorted_rows(
        find_contamination(docs, benchmark).select("doc_id", "item_ids").collect()
    ) == [(1, []), (2, ["2"])]


def test_removing_documents_or_spans_preserves_all_columns(spark):
    benchmark = make_benchmark(spark, [(1, "red fox")])
    rows = [
        (1, "é Red, fox! ran"),
        (2, "x " * 38 + "red fox"),
        (3, "x " * 39 + "red fox"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "spans", "contaminated", "row", "rest"
    )
    assert sorted_rows(drop_contaminated(docs, benchmark).collect()) == [
        (*row, *["mine"] * 5) for row in rows[2:]
    ]
    cleaned_docs = cut_contaminated_spans(docs, benchmark)
    assert cleaned_docs.columns == docs.columns
    assert [row.text for row in cleaned_docs.orderBy("doc_id").collect()] == [
        "é ! ran",
        "x " * 38,
        "x " * 39,
        None,
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)

import random

import pytest

from dialhouse.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    with_conflicting_columns,
)


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, duplicate_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - window + 1):
            if (key := tuple(lines[start : start + window])) in seen:
                duplicate_indices.update(range(start, start + window))
            seen.add(key)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated,
            len(lines),
            len(duplicate_indices),
        )
    return [results[row] for row in rows]


def test_keeps_first_occurrence_and_merges_overlapping_duplicate_windows(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny\nb\nc"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nc\nd"),
        (None, "b\nc\nd\nz"),
        (4, "a\nb"),
    ]
    assert sorted_rows(
        remove_repeated_lines(make_documents(spark, rows)).collect()
    ) == [
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\ny\nb\nc", 8, 4),
        (3, "", 4, 4),
        (4, "a\nb", 2, 0),
        (None, "z", 4, 3),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (
            n,
            "\n".join(
                rng.choices(["a", "b", "ab", "é", "c\r", ""], k=rng.randrange(14))
            ),
        )
        for n in range(80)
    ]
    rows += EDGE_CASE_ROWS
    result = remove_repeated_lines(make_documents(spark, rows), window)
    assert sorted_rows(result.collect()) == sorted_rows(brute_force(rows, window))


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    docs = spark.sql("SELECT id AS doc_id, 'a\nb\nc' AS text FROM range(2)")
    result = remove_repeated_lines(
        with_conflicting_columns(docs, "row", "document", "starts", "lines", "N_LINES")
    )
    assert sorted_rows(result.collect()) == [
        (0, "a\nb\nc", *["mine"] * 5, 3, 0),
        (1, "", *["mine"] * 5, 3, 3),
    ]
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []

import re
import struct
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from dialhouse.llm import crosscheck, queries
from dialhouse.llm.__main__ import main
from dialhouse.llm.documents import resolve_tokenizer_path
from tests.helpers import assert_matches_sql
from tests.llm.corpus import make_documents, sorted_rows


def digest(value):
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.mark.parametrize(
    "name", ["url_verdicts", "benchmark_contamination", "line_dedup"]
)
def test_query_matches_reference_sql(spark, snapshot, duck, name):
    assert_matches_sql(
        getattr(queries, name)(spark, snapshot), duck, getattr(crosscheck, name.upper())
    )


def test_token_digests_match_reference_tokenizer(spark, snapshot, duck):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY))
    expected = []
    for doc_id, text in duck.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                digest(struct.pack(f"<{len(ids)}I", *ids)),
                digest(decoded),
            )
        )
    assert sorted_rows(
        queries.bpe_round_trip(spark, snapshot).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_held_out_accuracy(spark, snapshot, duck, query, label, fold, folds):
    true_labels = dict(
        duck.sql(
            f"SELECT doc_id, {label} FROM labels WHERE {label} IS NOT NULL"
        ).fetchall()
    )
    rows = query(spark, snapshot).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(correct) >= 0.92 * len(correct)


def test_cli_writes_complete_result(spark, snapshot, duck, tmp_path):
    main(["bm25_top_k", "--snapshot", snapshot, "--output", str(tmp_path / "matches")])
    expected_query_ids = duck.sql(
        "SELECT doc_id FROM documents WHERE doc_id % 50 = 0 AND regexp_matches(text, '[A-Za-z]')"
    )
    actual_query_ids = (
        spark.read.parquet(str(tmp_path / "matches"))
        .filter("rank = 1")
        .select("query_id")
    )
    assert sorted_rows(actual_query_ids.collect()) == sorted_rows(
        expected_query_ids.fetchall()
    )


def test_digest_columns_on_small_snapshot(spark, tmp_path):
    # The token and key are fake test credentials.
    text = f"é token={'0f' * 16} and q8Zr2LxV0pKd7WmB4tYh9NcE"
    make_documents(spark, [(1, text), (2, f"<{text}>"), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    first, _, last = sorted_rows(queries.secret_spans(spark, str(tmp_path)).collect())
    assert first == (
        1,
        1,
        0,
        1,
        digest("assign:2:40,hex:8:40"),
        "assign:2:40,hex:8:40,random:45:69",
    )
    assert last == (3, 0, 0, 0, digest(""), "")
    assert sorted_rows(queries.substring_dedup(spark, str(tmp_path)).collect()) == [
        (1, 70, 0, 0, digest(text)),
        (2, 72, 70, 1, digest("<>")),
        (3, 0, 0, 0, digest("")),
    ]
    components = sorted_rows(queries.simhash_components(spark, str(tmp_path)).collect())
    assert components[2] == (3, "0" * 16, 3)
    assert all(
        re.fullmatch("[0-9a-f]{16}", fingerprint) for _, fingerprint, _ in components
    )


def test_assignment_span_starts_at_keyword_but_detection_depends_on_value(
    spark, tmp_path
):
    # The keys and password are fake test credentials.
    texts = [
        '😀 my_API_KEY" : "abc.defgh" x',
        "secret=AKIAABCDEFGH1234",
        "password=1234567",
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted_rows(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (0, 1, 0, 0, digest("assign:5:26"), "assign:5:26"),
        (1, 1, 1, 0, digest("assign:0:23,access:7:23"), "assign:0:23,access:7:23"),
        (2, 0, 0, 0, digest(""), ""),
    ]

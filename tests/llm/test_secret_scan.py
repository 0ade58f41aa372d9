"""Tests for secret scanning. All keys, tokens and passwords are fake."""

import random
import string

from dialhouse.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)

HEX = "0123456789abcdef" * 2


def detected_secrets(spark, texts):
    rows = (
        scan_secrets(make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def test_detects_known_secret_patterns(spark):
    cases = {
        '😀é API_KEY" : "abc.defgh" x': [("assign", "abc.defgh")],
        f"token={HEX}": [("assign", HEX), ("hex", HEX)],
        "secret=AKIAABCDEFGH1234": [
            ("assign", "AKIAABCDEFGH1234"),
            ("access", "AKIAABCDEFGH1234"),
        ],
        "password=1234567 AKIAABCDEFGH123": [],
        "token=secret = abcdefghij": [],
        "to\u212aen=abcdefghij": [],
        "word " * 300_000 + "passwd:abcdefgh": [("assign", "abcdefgh")],
    }
    assert detected_secrets(spark, cases) == list(cases.values())


def test_detects_random_strings_without_keyword_context(spark):
    rng = random.Random(5)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 60)))
        for alphabet in alphabets * 100
    ]
    results = detected_secrets(
        spark, [f"{prose(rng, 9)} {key}, {prose(rng, 9)}" for key in keys]
    )
    assert sum(spans == [("random", key)] for spans, key in zip(results, keys)) >= 196


def test_multi_megabyte_random_string_is_single_span(spark):
    blob = "".join(random.Random(5).choices(string.ascii_letters, k=2_000_000))
    assert detected_secrets(spark, [blob]) == [[("random", blob)]]


def test_does_not_flag_digests_identifiers_or_words(spark):
    non_secrets = [
        "9E107D9D372BB6826BD81D3542A419D6",
        "/orders/3f2b8c1e-9d4a-4b7e-a1c6-0e5f7d2a9b38",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "01HZX3K9V7Q2M8R4T6W0YBCDEF",
        "getCustomerAccountBalance2 MAX_RETRY_COUNT_PER_HOST usr/lib/x86_64-linux-gnu/qt5",
        "Donaudampfschifffahrtsgesellschaft 4111-1111-1111-1111-0000 " + "-" * 80,
        "ab-" * 100_000,
    ]
    assert detected_secrets(spark, non_secrets) == [[]] * len(non_secrets)


def test_redacts_overlapping_secrets_once(spark):
    docs = make_documents(
        spark, [(1, f"é token={HEX} and q8Zr2LxV0pKd7WmB4tYh9NcE."), (2, None)]
    )
    redacted = scan_secrets(docs, redact=True).orderBy("doc_id").collect()
    assert [row.redacted_text for row in redacted] == [
        "é token=<assign> and <random>.",
        "",
    ]


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    result = scan_secrets(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "_0", "SECRETS")
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        (*row, "mine", "mine", []) for row in EDGE_CASE_ROWS
    )
    assert scan_secrets(make_documents(spark, [])).collect() == []

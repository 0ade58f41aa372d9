"""Test merge rules against a row-by-row reference implementation on DataFrames, stored tables and SQL."""

import random
from collections import Counter
from functools import reduce
from itertools import permutations

import duckdb
import pytest

from dialhouse.operators.merge import (
    append_versions,
    insert_absent,
    newest_wins,
    upsert,
)
from dialhouse.warehouse.layout import TableLayout
from dialhouse.warehouse.setup import create_target
from tests.helpers import make_df, rows

DDL = "id string, version int, origin string"
LAYOUT = TableLayout(
    "things",
    {"id": "string", "version": "int", "origin": "string"},
    required=("id",),
    partition_by="version",
    indexed=("id", "version"),
)
RULES = {
    "insert_absent": insert_absent("id"),
    "append_versions": append_versions("id", "version"),
    "upsert": upsert("id"),
    "newest_wins": newest_wins("id", "version"),
    "newest_of_several": newest_wins("id", "version", several_versions=True),
}
VERSIONS = [None, 1, 2, 3]


def make_merge_case(rule_name: str) -> tuple[list[tuple], list[tuple], Counter]:
    """Return existing rows with duplicates and null versions, an incoming batch, and the expected merge result."""
    rng = random.Random(rule_name)
    existing = [
        (f"k{rng.randrange(60)}", rng.choice(VERSIONS), "stored") for _ in range(120)
    ]
    rows_per_key = 2 if rule_name in ("append_versions", "newest_of_several") else 1
    batch = [
        (f"k{key}", version, "batch")
        for key in range(20, 80)
        for version in rng.sample(VERSIONS, rows_per_key)
    ]
    if rule_name == "append_versions":
        existing_keys = {row[:2] for row in existing}
        return (
            existing,
            batch,
            Counter(existing + [row for row in batch if row[:2] not in existing_keys]),
        )

    latest_by_key = {row[0]: row for row in sorted(batch, key=lambda row: row[1] or 0)}

    def merge_row(row: tuple) -> tuple:
        incoming = latest_by_key.get(row[0])
        if incoming is None or rule_name == "insert_absent":
            return row
        return (
            incoming
            if rule_name == "upsert" or row[1] is None or row[1] < (incoming[1] or 0)
            else row
        )

    inserted = [
        latest_by_key[key]
        for key in latest_by_key.keys() - {row[0] for row in existing}
    ]
    return existing, batch, Counter([*map(merge_row, existing), *inserted])


def assert_counts(
    report, existing: list[tuple], batch: list[tuple], expected: Counter
) -> None:
    upserted_count = sum(count for row, count in expected.items() if row[2] == "batch")
    inserted_count = expected.total() - len(existing)
    assert report.staged_rows == len(batch)
    assert (report.inserted_rows, report.replaced_rows) == (
        inserted_count,
        upserted_count - inserted_count,
    )


@pytest.mark.parametrize("name", RULES)
def test_dataframe_merge_matches_reference(spark, name):
    existing, batch, expected = make_merge_case(name)
    assert (
        Counter(
            rows(
                RULES[name].merged(
                    make_df(spark, DDL, existing), make_df(spark, DDL, batch)
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("order", list(permutations([None, 1, 2])), ids=str)
def test_upsert_if_newer_keeps_latest_version_regardless_of_arrival_order(spark, order):
    batches = (make_df(spark, DDL, [("k", version, "batch")]) for version in order)
    assert rows(reduce(RULES["newest_wins"].merged, batches)) == [("k", 2, "batch")]


@pytest.mark.parametrize("name", RULES)
def test_table_merge_matches_reference_and_is_idempotent(spark, warehouse, name):
    existing, batch, expected = make_merge_case(name)
    table = create_target(warehouse, LAYOUT, make_df(spark, DDL, existing).coalesce(3))
    assert_counts(
        table.load(make_df(spark, DDL, batch), RULES[name]), existing, batch, expected
    )
    assert Counter(rows(table.read())) == expected
    assert table.merge(table.staging.read(), RULES[name]).inserted_rows == 0
    assert Counter(rows(spark.table(table.catalog_name))) == expected

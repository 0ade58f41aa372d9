from datetime import datetime

import pytest

from dialhouse.feeds import evaluations
from dialhouse.session import materialize
from dialhouse.validation import catalog, content, reconcile
from tests.helpers import (
    RUN_TIME,
    make_contact,
    contact_records,
    evaluation,
    evaluation_records,
    final_plan,
    make_df,
    local_time_at,
    collect_single_row,
    rows,
)

TIMESTAMPS_SCHEMA = "contact_id string, last_update_timestamp timestamp_ntz, initiation_timestamp timestamp_ntz"
CATALOG_SCHEMA = "environment string, table_name string, ordinal_position int, column_name string, data_type string"

# Maps each contact ID to its update hours in the history (UTC) and in the target (local time).
CONTACTS = {
    "fine": ([8, 10, 10, None], [12]),
    "undated": ([None], [None]),
    "MISSING": ([10], []),
    "EXTRA": ([], [12, 12]),
    "DUPLICATE": ([10], [12, 11]),
    "NULL_TIME": ([10], [None]),
    "NOT_SHIFTED": ([10], [10]),
    "STALE": ([10], [11]),
    "AHEAD": ([10], [13]),
    None: ([10], []),
}


def at(hour: int | None, day: int = 1) -> datetime | None:
    return None if hour is None else datetime(2026, 9, day, hour)


@pytest.fixture
def sides(spark):
    return [
        make_df(
            spark,
            TIMESTAMPS_SCHEMA,
            [
                (contact_id, at(hour), None)
                for contact_id, hours in CONTACTS.items()
                for hour in hours[side]
            ],
        )
        for side in (0, 1)
    ]


def test_find_discrepancies_classifies_every_fault_type(sides):
    assert rows(reconcile.find_discrepancies(*sides), "contact_id", "fault") == sorted(
        (contact_id, contact_id)
        for contact_id in CONTACTS
        if contact_id and contact_id.isupper()
    )


def test_latest_status_counts_two_nulls_as_a_mismatch(sides):
    assert rows(reconcile.latest_status(*sides)) == [
        ("DUPLICATE", 1),
        ("LATEST MATCHES", 1),
        ("TIMESTAMP MISMATCH", 5),
    ]


def test_full_reconciliation_counts_rows_and_treats_null_timestamps_as_matches(sides):
    assert dict(rows(reconcile.full_reconciliation(*sides))) == {
        "MISSING_FROM_FLATTENED": 1,
        "EXTRA_IN_FLATTENED": 2,
        "TIMESTAMP_MISMATCH": 4,
        "LATEST_MATCHES": 4,
    }


def test_full_reconciliation_plan_has_no_join(sides):
    assert "Join" not in final_plan(reconcile.full_reconciliation(*sides))


def test_local_shift_pairs_treats_null_history_update_timestamp_as_latest(spark):
    before_cutoff = datetime(2026, 8, 31, 22, 29)
    history_df = make_df(
        spark,
        TIMESTAMPS_SCHEMA,
        [("a", at(20), at(5)), ("a", None, at(6)), ("old", at(20), before_cutoff)],
    )
    target_df = make_df(
        spark,
        TIMESTAMPS_SCHEMA,
        [
            ("a", None, at(8)),
            ("a", None, at(7)),
            ("a", None, None),
            ("old", None, None),
        ],
    )
    pairs_df = reconcile.local_shift_pairs(history_df, target_df, RUN_TIME).select(
        "flattened_timestamp", "validation_status"
    )
    assert rows(pairs_df) == [(None, "MISMATCH"), (at(7), "MISMATCH"), (at(8), "MATCH")]


def test_column_differences_compares_target_rows_with_matching_source_version(spark):
    source_df = contact_records(
        spark,
        make_contact("a", 9, "then"),
        make_contact("a", 10, "now"),
        make_contact("b", None, "undated"),
    )
    target_rows = [
        ("a", local_time_at(9), "then", ""),
        ("a", local_time_at(10), "then", ""),
        ("a", local_time_at(11), "unknown version", ""),
    ]
    ddl = "contact_id string, last_update_timestamp timestamp_ntz, queue_name string, channel string"
    assert rows(
        reconcile.column_differences(
            source_df, make_df(spark, ddl, [*target_rows, ("b", None, "wrong", None)])
        )
    ) == [
        ("channel", 2, 3, 1),
        ("contact_id", 0, 3, 1),
        ("last_update_timestamp", 0, 3, 1),
        ("queue_name", 2, 3, 1),
    ]


def test_load_gaps_counts_distinct_ids_per_day(spark):
    source_df = evaluation_records(
        spark, *map(evaluation, ("stored", "lost", " lost", None))
    )
    gaps_df = reconcile.load_gaps(
        source_df,
        evaluations.business_id(source_df),
        make_df(spark, "id string", [("stored",)] * 2),
    )
    assert rows(gaps_df) == [("2026", "09", "01", 2, 1)]


def test_schema_differences_compares_columns_by_position(spark):
    table_schemas = {
        ("same", "t"): "a:int b:int",
        ("same", "t_staging"): "a:int b:int",
        ("swapped", "t"): "a:int b:int",
        ("swapped", "t_staging"): "b:int a:int",
        ("retyped", "t"): "a:int b:int",
        ("retyped", "t_staging"): "a:int b:text",
        ("no staging", "t"): "a:int",
        ("same", "unrelated"): "a:int",
    }
    columns = [
        (*table_key, position, *column.split(":"))
        for table_key, schema in table_schemas.items()
        for position, column in enumerate(schema.split(), start=1)
    ]
    differences_df = catalog.schema_differences(
        make_df(spark, CATALOG_SCHEMA, columns), ["t"]
    ).select("environment", "ordinal_position")
    assert rows(differences_df) == [
        ("no staging", 1),
        ("retyped", 2),
        ("swapped", 1),
        ("swapped", 2),
    ]


def test_text_columns_are_listed_by_position(spark):
    columns = [
        ("e", "t", 10, "a", "text"),
        ("e", "t", 2, "z", "character varying"),
        ("e", "t", 3, "n", "bigint"),
    ]
    assert rows(catalog.text_column_lists(make_df(spark, CATALOG_SCHEMA, columns))) == [
        ("e", "t", 2, "z, a")
    ]


def test_blank_strings_checks_all_non_excluded_string_columns(spark):
    df = make_df(
        spark,
        "`a.b` string, tabs string, skipped string, n int",
        [("", "\t", " ", 1), ("  ", None, "", 2)],
    )
    assert rows(content.blank_strings(df, except_for=["skipped"])) == [("a.b", 2)]
    assert rows(content.blank_strings(df.select("n"))) == []


def test_load_coverage_reports_zero_rows_for_empty_table(spark):
    coverage = collect_single_row(
        content.load_coverage(
            make_df(
                spark, f"{TIMESTAMPS_SCHEMA}, etl_loaded_timestamp timestamp_ntz", []
            )
        )
    )
    assert (
        coverage["total_rows"],
        coverage["latest_update"],
        coverage["one_row_per_contact"],
    ) == (0, None, True)


def test_local_shift_pairs_does_not_broadcast_either_table(spark):
    history_df, target_df = (
        materialize(
            make_df(spark, TIMESTAMPS_SCHEMA, [("a", None, local_time_at(hour))])
        )
        for hour in (10, 12)
    )
    pairs_df = reconcile.local_shift_pairs(history_df, target_df, RUN_TIME)
    assert "Broadcast" not in final_plan(pairs_df)
    assert rows(pairs_df, "contact_id", "validation_status") == [("a", "MATCH")]

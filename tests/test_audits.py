import json
from datetime import UTC, datetime

from dialhouse.audits import landing, losses, previews
from dialhouse.audits.crosscheck import LINES_CTE
from dialhouse.audits.queries import contact_width_overflow, repair_invalid_utf8
from dialhouse.audits.trace import trace_contact_stages
from tests.helpers import make_contact, contact_records, make_df, local_time_at, rows

TARGET_SCHEMA = "contact_id string, last_update_timestamp timestamp_ntz"


def test_utf8_repair_matches_python_decoder(spark, snapshot, duck):
    bad_lines = duck.sql(
        f"WITH {LINES_CTE} SELECT feed, source_file, line_no, line_bytes FROM lines"
        " WHERE line_bytes IS NOT NULL AND NOT is_side"
    ).fetchall()
    surrogate_replacements = dict.fromkeys(range(0xDC80, 0xDD00), "?")
    expected = [
        (
            *line_key,
            text.translate(surrogate_replacements),
            sum(ord(char) in surrogate_replacements for char in text),
        )
        for *line_key, raw in bad_lines
        for text in [raw.decode(errors="surrogateescape")]
    ]
    assert expected
    assert rows(repair_invalid_utf8(spark, snapshot)) == sorted(expected)


def test_lateness_is_counted_in_local_days(spark):
    files = {
        "f/2026/08/01/in time.json": datetime(2026, 8, 4, 21, 59, tzinfo=UTC),
        "f/2026/08/01/late.json": datetime(2026, 8, 4, 22, 0, tzinfo=UTC),
        "f/2026/02/30/a.json": datetime(2026, 8, 1, tzinfo=UTC),
        "f/replay/2026/08/01/a.json": datetime(2026, 8, 1, tzinfo=UTC),
    }
    lines = [("f", *file) for file in files.items()]
    missed = landing.missed_files(
        make_df(spark, "feed string, source_file string, landed_at timestamp", lines)
    )
    assert rows(missed, "reason", "days_late") == [
        ("impossible_date", None),
        ("late", 4),
        ("outside_day_folder", 0),
    ]


def test_decimal_truncation_is_not_counted_as_cast_loss(spark):
    values = [(text, 1) for text in ("1.9", " x", "1e2", " ", None)]
    records = make_df(
        spark, "agentconnectionattempts string, totalpausecount int", values
    )
    assert rows(losses.count_cast_losses(records)) == [
        ("agent_connection_attempts", 3, 2, "1e2")
    ]


def test_fill_rate_drops_when_field_stops_arriving(spark):
    records = contact_records(
        spark,
        make_contact("a", 9, "q", arrived="2026-08-31-09"),
        make_contact("b", 9, "q"),
        make_contact("c"),
    )
    rates = losses.compute_fill_rates(records).filter(
        "column_name IN ('queue_name', 'recordings') AND row_count = 2"
    )
    assert rows(rates, "column_name", "fill_rate", "change") == [
        ("queue_name", 0.5, -0.5),
        ("recordings", 0.0, 0.0),
    ]


def test_unmapped_attributes_report_likely_typos(spark):
    records = contact_records(
        spark,
        make_contact(
            "a",
            attributes='{"callername": 1, "callername": 2, "a.b": null, "CallerName": "x", "callData": {}}',
        ),
        make_contact(None, attributes=json.dumps({"a.b": 1})),
        make_contact("broken", attributes='{"unseen": 1'),
    )
    unmapped = losses.find_unmapped_attributes(records).drop("first_day", "last_day")
    assert rows(unmapped) == [("a.b", 2, 1, None), ("callername", 1, 1, "CallerName")]


def test_widths_are_measured_in_bytes(spark):
    data = [(1, "abcd", "x" * 99), (2, "ééé", None), (3, None, None)]
    df = make_df(spark, "id int, narrow string, free string", data)
    assert rows(losses.find_width_overflows(df, {"narrow": 4, "absent": 1}, "id")) == [
        (2, "narrow", 6, 4)
    ]
    assert rows(losses.find_width_overflows(df, {}, "id")) == []


def test_merge_preview_evaluates_duplicate_target_rows_individually(spark):
    records = contact_records(
        spark,
        make_contact("new", 10),
        make_contact("equal", 10),
        make_contact("mixed", 10),
        make_contact("undated"),
    )
    target_rows = [
        ("equal", local_time_at(10)),
        ("mixed", local_time_at(9)),
        ("mixed", local_time_at(11)),
        ("undated", None),
        ("extra", None),
    ]
    preview = previews.preview_merge(
        records, make_df(spark, TARGET_SCHEMA, target_rows)
    )
    assert rows(preview, "contact_id", "action", "target_rows", "rows_replaced") == [
        ("equal", "keep", 1, 0),
        ("mixed", "update", 2, 1),
        ("new", "insert", 0, 0),
        ("undated", "update", 1, 1),
    ]


def test_backfill_selects_only_partitions_with_unloaded_latest_records(spark):
    records = contact_records(
        spark,
        make_contact("loaded", 9, arrived="2026-09-01-09"),
        make_contact("stale", 9, arrived="2026-09-01-09"),
        make_contact("stale", 10, arrived="2026-09-01-10"),
        make_contact("missing", 10, arrived="2026-09-01-10"),
    )
    partitions = previews.find_backfill_partitions(
        records,
        make_df(
            spark,
            TARGET_SCHEMA,
            [("loaded", local_time_at(9)), ("stale", local_time_at(9))],
        ),
    )
    assert rows(partitions.drop("year", "month", "day")) == [("10", 2, 1, 1)]


def test_trace_ranks_all_rows_before_applying_limit(spark):
    records = contact_records(
        spark,
        *(make_contact(" a", hour) for hour in (12, 10, 10, 11)),
        make_contact("ab", 13),
    )
    assert rows(
        trace_contact_stages(records, "a", rows_per_stage=2), "stage", "place", "row_id"
    ) == [
        *(("flattened", 1, 1), ("flattened", 2, 2), ("latest", 1, 0)),
        *(("source", 1, 1), ("source", 2, 2), ("versions", 1, 2), ("versions", 2, 3)),
    ]
    assert rows(trace_contact_stages(records, "unknown")) == []


def test_detects_contact_width_overflow_in_snapshot(spark, tmp_path):
    records = contact_records(
        spark, make_contact("fits", 9, "é" * 5), make_contact("too long", 9, "é" * 6)
    )
    records.write.parquet(str(tmp_path / "contact_records.parquet"))
    widths = [
        ("prod", "contact_target", "queue_name", 10),
        ("dev", "contact_target", "queue_name", 1),
    ]
    catalog = make_df(
        spark,
        "environment string, table_name string, column_name string, max_bytes int",
        widths,
    )
    catalog.write.parquet(str(tmp_path / "warehouse_columns.parquet"))
    assert rows(contact_width_overflow(spark, str(tmp_path))) == [
        (1, "too long", "queue_name", 12, 10)
    ]


def test_quarantine_rerun_appends_only_new_lines(spark, tmp_path):
    # Synthetic, deliberately corrupted lines.
    lines = [("analytics", "a.json", line_no, "{", None) for line_no in (1, 2)]
    ddl = "feed string, source_file string, line_no bigint, line_text string, line_bytes binary"
    for batch in (lines[:1], lines, lines):
        quarantined = landing.quarantine_corrupt_lines(
            make_df(spark, ddl, batch), str(tmp_path / "quarantine")
        )
    assert rows(quarantined, "line_no") == [(1,), (2,)]

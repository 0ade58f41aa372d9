import shlex
from datetime import datetime
from uuid import uuid4

import pytest

from dialhouse import cli
from tests.helpers import (
    make_contact,
    contact_records,
    write_feed,
    make_df,
    write_landing_file,
    collect_single_row,
    rows,
)


@pytest.fixture
def database():
    return f"test_{uuid4().hex}"


@pytest.fixture
def dialhouse(spark, tmp_path, database):
    """Return a CLI runner that expands ``~`` to a temp directory and ``@`` to the test warehouse options."""

    def run(command: str) -> int:
        args = shlex.split(
            command.replace("@", f"--warehouse ~/warehouse --database {database}")
        )
        return cli.main([arg.replace("~", str(tmp_path)) for arg in args])

    return run


def test_loads_landing_files_into_warehouse_end_to_end(
    spark, dialhouse, tmp_path, database
):
    write_landing_file(
        tmp_path / "analytics",
        "2026/09/01/a.json",
        {"CustomerMetadata": {"ContactId": "a"}},
        "",
    )
    dialhouse("create-tables @")
    dialhouse(
        f"chain analytics --landing ~/analytics --folder ~/out --table {database}.feed @ --run-time 2026-09-02"
    )
    write_landing_file(
        tmp_path / "analytics",
        "2020/01/01/b.json",
        {"CustomerMetadata": {"ContactId": "b"}},
    )
    dialhouse(
        "preprocess analytics --landing ~/analytics --folder ~/out --initial-load true"
    )
    dialhouse("stream-landing analytics --landing ~/analytics --folder ~/out")
    dialhouse(f"discover --folder ~/out --table {database}.feed")
    dialhouse(f"load-analytics --source table:{database}.feed @ --initial-load")
    dialhouse("compact analytics_target @")
    assert rows(spark.table(f"{database}.analytics_target"), "contact_id") == [
        ("a",),
        ("b",),
    ]

    dialhouse(
        "audit-landing analytics line-counts --landing ~/analytics --output ~/counts"
    )
    counts = collect_single_row(spark.read.parquet(str(tmp_path / "counts")))
    assert (counts["blank_lines"], counts["written_records"]) == (1, 2)


def test_verification_fails_until_contacts_are_loaded(
    spark, dialhouse, tmp_path, caplog
):
    write_feed(contact_records(spark, make_contact("a", 10)), tmp_path / "contacts")
    dialhouse("create-tables @")
    assert dialhouse("verify-contacts --source ~/contacts @") == 1
    assert "missing_contacts: 1" in caplog.text
    dialhouse(
        "load-contacts --source ~/contacts @ --run-time 2026-09-02T00:30+02:00 --lookback-hours 1"
    )
    assert dialhouse("verify-contacts --source ~/contacts @") == 0


def test_loads_and_checks_custom_target(spark, dialhouse, tmp_path, database):
    write_feed(
        contact_records(
            spark, make_contact("a", 10, initiationtimestamp="2026-09-01 09:00:00")
        ),
        tmp_path / "contacts",
    )
    ddl = "contact_id string, initiation_timestamp timestamp_ntz, last_update_timestamp timestamp_ntz"
    write_feed(
        make_df(spark, ddl, [("a", datetime(2026, 9, 1, 9), datetime(2026, 9, 1, 10))]),
        tmp_path / "history",
    )
    dialhouse("create-target versions --like contact_target @")
    dialhouse(
        "load-contacts --source ~/contacts @ --target versions --initial-load --keep-versions"
    )
    assert rows(spark.table(f"{database}.versions"), "contact_id") == [("a",)]

    dialhouse(
        "check-contacts @ --target versions --history ~/history --run-time 2026-09-02 --output ~/checks"
    )
    reports = {
        folder.name: rows(spark.read.parquet(str(folder)))
        for folder in (tmp_path / "checks").iterdir()
    }
    assert reports.pop("summary") == [(name, 0, True, 1) for name in sorted(reports)]
    assert reports.pop("check_load_coverage")[0][:2] == (1, 1)
    assert reports == {
        "check_latest_status": [("LATEST MATCHES", 1)],
        "check_full_reconcile": [("LATEST_MATCHES", 1)],
        "check_local_shift_summary": [("MATCH", 1)],
        "check_hierarchy_population": [(1, *[0] * 11)],
        "check_schema_diff": [],
        "check_duplicate_keys": [],
        "check_hierarchy_columns": [],
        "blank_string_report": [],
    }

    write_feed(contact_records(spark, make_contact("a", 11)), tmp_path / "contacts")
    dialhouse(
        "load-contacts --source ~/contacts @ --target versions --initial-load --keep-versions"
    )
    dialhouse(
        "check-contacts @ --target versions --checks check_duplicate_keys --output ~/later"
    )
    reports = {
        folder.name: rows(spark.read.parquet(str(folder)))
        for folder in (tmp_path / "later").iterdir()
    }
    assert reports == {
        "check_duplicate_keys": [("a", 2)],
        "summary": [("check_duplicate_keys", 1, False, 2)],
    }
    with pytest.raises(ValueError, match="check_latest_status needs a history"):
        dialhouse("check-contacts @ --target versions --checks check_latest_status")


def test_chain_repairs_invalid_utf8_and_logs_new_fields(
    spark, dialhouse, tmp_path, database, caplog
):
    # Synthetic, deliberately corrupted line.
    write_landing_file(
        tmp_path / "evaluations",
        "2026/09/01/a.json",
        b'{"evaluationId": "caf\xe9", "reviewRound": 2}',
    )
    dialhouse("create-target reviews --like evaluation_target @")
    feed_options = f"--landing ~/evaluations --folder ~/out --table {database}.feed"
    dialhouse(
        f"chain evaluations {feed_options} @ --target reviews --initial-load --repair-encoding"
    )
    assert rows(spark.table(f"{database}.reviews"), "evaluation_id") == [("caf?",)]
    assert "reviewRound (1 records)" in caplog.text


def test_jobs_accept_options_and_succeed_without_input(dialhouse):
    dialhouse("create-tables @ --recreate contact_target")
    for command in (
        "preprocess evaluations --landing ~/none --folder ~/out --excluded-years 2024 --repair-encoding",
        "load-contacts --source ~/none @ --reread --latest-only --keep-versions --staging-only --debug-contact-id a",
        "load-evaluations --source ~/none @ --mode insert-only --lookback-days 0",
        "load-analytics --source ~/none @ --detailed-metrics --sample-logging false",
        "backfill-contacts --source ~/none @ --first-hour 2026-08-14T00 --hours 48",
        "stream-contacts --source ~/none @ --keep-versions --files-per-batch 10",
        "stream-evaluations --source ~/none @ --files-per-batch 10",
        "stream-analytics --source ~/none @ --files-per-batch 10",
        "stream-metrics --source ~/none @ --files-per-batch 10",
        "add-hierarchy-columns @",
        "repair-contacts @",
        "superseded-files contact_target @",
    ):
        assert dialhouse(command) == 0


def test_query_prints_results(dialhouse, snapshot, capsys):
    assert (
        dialhouse(f"query check_load_coverage --snapshot {shlex.quote(snapshot)}") == 0
    )
    assert "one_row_per_contact" in capsys.readouterr().out


def test_query_accepts_only_supported_options(spark, dialhouse, snapshot, tmp_path):
    dialhouse(
        f"query check_local_shift_rows --snapshot {shlex.quote(snapshot)} --run-time 2030-01-01 --output ~/rows"
    )
    assert spark.read.parquet(str(tmp_path / "rows")).isEmpty()
    with pytest.raises(SystemExit, match="does not take --contact-id"):
        dialhouse("query check_local_shift_rows --snapshot ~/any --contact-id a")


@pytest.mark.parametrize(
    "wrong", ["--initial-load yes", "--lookback-days 1.5", "--latest-only"]
)
def test_rejects_invalid_options_before_running(dialhouse, wrong):
    with pytest.raises(SystemExit):
        dialhouse(f"load-analytics --source ~/any @ {wrong}")

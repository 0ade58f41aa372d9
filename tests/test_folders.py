"""Tests for partitioned Parquet folders: partition pruning, idempotent appends and catalog registration."""

import logging

import pytest
from pyspark.sql import functions as F

from dialhouse.session import session_settings, split_settings
from dialhouse.sources.discovery import DiscoveryResult, discover_partitions
from dialhouse.sources.folders import FeedFolder, FeedTable, append_idempotent
from dialhouse.sources.new_files import FileBatch, FileLedger
from dialhouse.sources.windows import DAY_KEYS, recent_days, recent_hours
from dialhouse.storage import Storage
from tests.helpers import (
    DAY_PARTITION_SCHEMA,
    RUN_TIME,
    SimulatedCrash,
    write_feed,
    make_df,
    rows,
)


@pytest.fixture
def add_day(spark, tmp_path):
    def write_partition(
        day: str, ddl: str = "a int", *values, subdir: str = ""
    ) -> None:
        write_feed(
            make_df(
                spark,
                f"{ddl}, {DAY_PARTITION_SCHEMA}",
                [(*(values or [1]), *day.split("-"))],
            ),
            tmp_path / subdir,
        )

    return write_partition


@pytest.fixture
def table(warehouse):
    return f"{warehouse.database}.feed"


def test_read_merges_schemas_only_from_files_in_window(spark, tmp_path, add_day):
    add_day("2026-08-30", "outside int")
    add_day("2026-08-31", "a int")
    add_day("2026-09-01", "a int, b string", 2, "new")
    recent = (
        FeedFolder(spark, str(tmp_path))
        .read(recent_days(RUN_TIME, 1))
        .drop("source_file")
    )
    assert rows(recent) == [
        (1, None, "2026", "08", "31"),
        (2, "new", "2026", "09", "01"),
    ]


def test_read_returns_none_when_no_files_match(spark, tmp_path, add_day):
    assert FeedFolder(spark, str(tmp_path / "absent")).read() is None
    add_day("2020-01-01")
    assert FeedFolder(spark, str(tmp_path)).read(recent_days(RUN_TIME, 1)) is None


def test_window_requires_matching_partition_columns(spark, tmp_path, add_day):
    add_day("2026-09-01")
    with pytest.raises(
        ValueError, match="must be partitioned by year, month, day, hour"
    ):
        FeedFolder(spark, str(tmp_path)).read(recent_hours(RUN_TIME, 1))


def test_read_rejects_non_hive_style_partitions(spark, tmp_path):
    write_feed(make_df(spark, "a int", [(1,)]), tmp_path / "2026/09/01")
    with pytest.raises(ValueError, match="register them as a table"):
        FeedFolder(spark, str(tmp_path)).read()


def test_ledger_reads_only_entries_for_listed_days(spark, tmp_path):
    ledger = FileLedger(spark, str(tmp_path))
    for files in (["2020/01/01/a", "undated"], ["2026/08/31/a", "2026/09/01/a"]):
        ledger.begin(FileBatch(files))
        ledger.commit()
    assert list(ledger.unseen(["undated", "2020/01/01/late", "2026/09/01/a"])) == [
        ("2020/01/01/late",)
    ]
    (old_entry,) = tmp_path.glob("done/0-20200101-*.json")
    old_entry.write_text(
        "damage made up for this test, which fails any run that opens the file"
    )
    listed_files = [f"2026/09/01/{name}" for name in "abc"]
    assert list(ledger.unseen(listed_files, per_batch=1)) == [
        ("2026/09/01/b",),
        ("2026/09/01/c",),
    ]


def test_interrupted_append_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    batch = make_df(
        spark,
        f"n int, {DAY_PARTITION_SCHEMA}",
        [(1, "2026", "08", "31"), (2, "2026", "09", "01")],
    )
    folder = str(tmp_path / "out")
    commit_marker = str(tmp_path / "receipt")
    original_move = Storage.move

    def move_august_only(storage, source, destination):
        if "month=09" in destination:
            raise SimulatedCrash
        original_move(storage, source, destination)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "move", move_august_only)
        append_idempotent(batch, folder, commit_marker, DAY_KEYS)
    for _ in range(2):
        append_idempotent(batch, folder, commit_marker, DAY_KEYS)
    assert rows(spark.read.parquet(folder), "n") == [(1,), (2,)]


def test_discovery_adds_partitions_without_evolving_schema(
    spark, tmp_path, add_day, table, caplog
):
    assert discover_partitions(spark, str(tmp_path), table) == DiscoveryResult(
        [], [], []
    )
    add_day("2026-08-30", "a int")
    add_day("2026-08-31", "a int, b string", 2, "x")
    assert discover_partitions(spark, str(tmp_path), table).added == [
        ("2026", "08", "30"),
        ("2026", "08", "31"),
    ]
    add_day("2026-09-01", "a int, b string, note string", 3, "y", "new")
    with caplog.at_level(logging.WARNING):
        assert discover_partitions(spark, str(tmp_path), table).added == [
            ("2026", "09", "01")
        ]
    assert "column note is string in the new files" in caplog.text
    assert rows(spark.table(table).drop("year", "month")) == [
        (1, None, "30"),
        (2, "x", "31"),
        (3, "y", "01"),
    ]


def test_discovery_ignores_temporary_folders(spark, tmp_path, add_day, table):
    add_day("2026-08-31")
    add_day("2026-09-01", "other string", "x", subdir="temporary")
    make_df(spark, "a int", [(9,)]).write.parquet(
        str(tmp_path / "year=2026/month=08/day=31/temporary")
    )
    discover_partitions(spark, str(tmp_path), table)
    assert rows(spark.table(table)) == [(1, "2026", "08", "31")]
    assert rows(*FeedTable(spark, table).layouts(), "a") == [(1,)]


def test_discovery_reports_missing_partitions_and_schema_conflicts(
    spark, tmp_path, add_day, table
):
    add_day("2026-08-30")
    discover_partitions(spark, str(tmp_path), table)
    (tmp_path / "year=2026/month=08/day=30").rename(
        tmp_path / "year=2026/month=08/day=31"
    )
    add_day("2026-09-01", "a string", "text")
    result = discover_partitions(spark, str(tmp_path), table)
    assert result.vanished == [("2026", "08", "30")]
    assert result.schema_changes == [
        "the new files disagree with each other about a column's type"
    ]
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3


def test_single_large_file_is_split_across_tasks(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "md5(string(id)) AS a", "'2026' AS year", "'09' AS month", "'01' AS day"
    )
    append_idempotent(df, str(tmp_path / "feed"), str(tmp_path / "receipt"), DAY_KEYS)
    (file,) = tmp_path.rglob("*.parquet")
    with session_settings(spark, split_settings(spark, file.stat().st_size // 3)):
        rows_per_task = (
            FeedFolder(spark, str(tmp_path / "feed"))
            .read()
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert rows(rows_per_task, "count") == [(10_000,)] * 3

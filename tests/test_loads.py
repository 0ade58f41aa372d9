import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialhouse.feeds import contacts
from dialhouse.plans import staged_load
from dialhouse.plans.staged_load import StagedLoad, switch
from dialhouse.session import materialize
from dialhouse.sources import folders, footers
from dialhouse.sources.folders import FeedFolder
from dialhouse.streaming.loads import stream_contacts
from dialhouse.warehouse.layout import TableLayout
from dialhouse.warehouse.setup import create_target
from dialhouse.warehouse.target import LoadReport
from tests.helpers import (
    make_contact,
    contact_records,
    write_feed,
    final_plan,
    make_df,
    rows,
    stop,
)


@pytest.fixture
def target(warehouse):
    return create_target(warehouse, contacts.TARGET)


@pytest.fixture
def source(spark, tmp_path):
    return FeedFolder(spark, str(tmp_path))


def read_contact_queues(table) -> list[tuple]:
    return rows(
        table.warehouse.spark.table(table.catalog_name), "contact_id", "queue_name"
    )


def test_switch_accepts_only_true_or_false():
    assert [switch(value) for value in (True, " TRUE ", "false")] == [True, True, False]
    with pytest.raises(ValueError, match="true or false"):
        switch("yes")


def test_newer_schema_wins_ties_regardless_of_input_order(spark):
    old_df = make_df(
        spark, "row_id bigint, contactid string, channel int", [(1, "a", 7)]
    )
    new_df = make_df(
        spark,
        "row_id bigint, contactid string, channel string, instancearn string",
        [(1, "a", "CHAT", None)],
    )
    for dfs in ((old_df, new_df), (new_df, old_df)):
        assert rows(contacts.target_rows(*dfs, latest_only=True), "channel") == [
            ("CHAT",)
        ]


def _write_conflicting_schemas(spark, folder, days: int) -> None:
    for sql_type, value in (("string", "text"), ("array<int>", [1])):
        records = [(value, "2026", "08", f"{day:02}") for day in range(1, days + 1)]
        write_feed(
            make_df(
                spark,
                f"value {sql_type}, year string, month string, day string",
                records,
            ),
            folder,
        )


def test_schema_discovery_uses_few_jobs_for_many_mixed_partitions(
    spark, source, tmp_path, monkeypatch
):
    _write_conflicting_schemas(spark, tmp_path, days=20)
    merge_schemas, calls = folders.combined_schema, []
    monkeypatch.setattr(
        folders,
        "combined_schema",
        lambda *args: calls.append(1) or merge_schemas(*args),
    )
    assert [df.count() for df in source.layouts()] == [20, 20]
    assert len(calls) == 4


def test_schema_discovery_works_on_filesystem_unsupported_by_pyarrow(
    spark, source, tmp_path, monkeypatch
):
    _write_conflicting_schemas(spark, tmp_path, days=2)
    monkeypatch.setattr(
        footers, "arrow_uri", lambda path: path.replace("file:", "unknown:")
    )
    assert [df.count() for df in source.layouts()] == [2, 2]


def test_stream_splits_large_batch_into_small_tasks(
    spark, target, tmp_path, monkeypatch
):
    write_feed(
        contact_records(
            spark,
            *(
                make_contact(f"c{n}", 9, arrived=f"2026-09-01-{n:02}")
                for n in range(12)
            ),
        ),
        tmp_path,
    )
    max_file_size = max(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    task_counts = []

    def count_tasks(_, batch_df):
        task_counts.append(batch_df.rdd.getNumPartitions())
        return LoadReport()

    monkeypatch.setattr(
        staged_load, "SOURCE_BYTES_PER_TASK", max_file_size, raising=False
    )
    monkeypatch.setattr(staged_load.StagedLoad, "load_batch", count_tasks)
    stream_contacts(FeedFolder(spark, str(tmp_path)), target, keep_versions=True)
    assert task_counts == [12]


@pytest.mark.parametrize(("width", "fused"), [(5, True), (90, False)])
def test_load_uses_whole_stage_codegen_only_for_narrow_schemas(
    spark, warehouse, width, fused
):
    layout = TableLayout("records", {f"c{n}": "bigint" for n in range(width)})
    plans = []
    source_df = materialize(
        spark.range(3).select(*(F.col("id").alias(name) for name in layout.columns))
    )

    def capture_plan(batch_df):
        plans.append(final_plan(source_df.select("*")))
        return batch_df

    report = StagedLoad(
        create_target(warehouse, layout), lambda df: df.c0, capture_plan, None
    ).load_batch(source_df)
    assert report.staged_rows == 3
    assert ["*(1)" in plan for plan in plans] == [fused]
    assert "*(1)" in final_plan(source_df.select("*"))

import time
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.sources.folders import FeedFolder
from dialhouse.streaming.loads import (
    stream_analytics,
    stream_contacts,
    stream_evaluations,
)
from dialhouse.streaming.metrics import stream_hourly_metrics
from dialhouse.warehouse.setup import create_target
from dialhouse.warehouse.table import Table
from tests.helpers import (
    SimulatedCrash,
    make_analysis,
    analysis_records,
    make_contact,
    contact_records,
    write_feed,
    evaluation,
    evaluation_records,
    local_time_at,
    rows,
    stop,
)


@pytest.fixture
def source(spark, tmp_path):
    return FeedFolder(spark, str(tmp_path))


def crash_after(patch, method_name: str) -> None:
    """Patch a Table method to crash after its write succeeds, before the batch is committed to the checkpoint."""
    original_method = getattr(Table, method_name)
    patch.setattr(
        Table,
        method_name,
        lambda *args, **kwargs: stop(original_method(*args, **kwargs)),
    )


@pytest.mark.parametrize(
    ("keep_versions", "expected"),
    [
        (False, [("a", local_time_at(10)), ("b", None)]),
        (True, [("a", local_time_at(9)), ("a", local_time_at(10)), ("b", None)]),
    ],
    ids=["newest wins", "every version"],
)
def test_contact_stream_handles_late_data_and_batch_replay(
    spark, warehouse, source, tmp_path, monkeypatch, keep_versions, expected
):
    target = create_target(warehouse, contacts.TARGET)
    write_feed(
        contact_records(spark, make_contact("a", 10), make_contact("b")), tmp_path
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after(patch, "load")
        stream_contacts(source, target, keep_versions=keep_versions)
    late_records = (
        make_contact("a", 9, arrived="2020-01-01-00"),
        make_contact("a", 10, arrived="2020-01-01-00"),
    )
    write_feed(contact_records(spark, *late_records), tmp_path)
    assert (
        stream_contacts(
            source, target, keep_versions=keep_versions, files_per_batch=1
        ).source_rows
        == 4
    )
    assert rows(target.read(), contacts.ID, contacts.UPDATED) == expected


def test_evaluation_stream_keeps_last_delivered_record(
    spark, warehouse, source, tmp_path
):
    target = create_target(warehouse, evaluations.TARGET)
    initial_records = (
        evaluation("e", 12, 1, "2026-08-01"),
        evaluation("e", 11, 2, "2026-08-02"),
    )
    write_feed(evaluation_records(spark, *initial_records), tmp_path)
    stream_evaluations(source, target)
    assert rows(target.read(), evaluations.SCORE) == [(2.0,)]
    write_feed(
        evaluation_records(spark, evaluation("e", 10, 3, "2026-08-03")), tmp_path
    )
    assert stream_evaluations(source, target).source_rows == 1
    assert rows(target.read(), evaluations.SCORE) == [(3.0,)]


def test_analytics_stream_keeps_first_delivered_record(
    spark, warehouse, source, tmp_path
):
    target = create_target(warehouse, analytics.TARGET)
    for days in (("01", "02"), ("03",)):
        write_feed(
            analysis_records(
                spark, *(make_analysis("c", day, f"2026-08-{day}") for day in days)
            ),
            tmp_path,
        )
        assert stream_analytics(source, target).source_rows == len(days)
    assert rows(target.read(), "version") == [("01",)]


def test_hourly_metrics_do_not_double_count_replayed_batch(
    spark, warehouse, source, tmp_path, monkeypatch
):
    write_feed(
        contact_records(spark, make_contact("a", 9), make_contact(" ", 10)), tmp_path
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after(patch, "replace")
        stream_hourly_metrics(source, warehouse)
    write_feed(
        contact_records(
            spark, make_contact("a"), make_contact("b", arrived="2020-01-01-00")
        ),
        tmp_path,
    )
    metrics_df = stream_hourly_metrics(source, warehouse).read().drop("month", "day")
    latest_update = datetime(2026, 9, 1, 10, tzinfo=UTC)
    assert rows(metrics_df) == [
        ("2020", "00", 1, 0, 1, None),
        ("2026", "22", 3, 1, 1, latest_update),
    ]


def stop_once_rows_are_read(spark, stream_future: Future) -> None:
    deadline = time.monotonic() + 120
    try:
        while not any(
            progress.numInputRows
            for query in spark.streams.active
            for progress in query.recentProgress
        ):
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.stop()


def test_running_stream_waits_for_first_file(spark, warehouse, source, tmp_path):
    target = create_target(warehouse, analytics.TARGET)
    write_feed(analysis_records(spark, make_analysis("c")), tmp_path / "_on_its_way")
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_analytics, source, target, every=timedelta(seconds=0.2)
        )
        (tmp_path / "_on_its_way/year=2026").rename(tmp_path / "year=2026")
        stop_once_rows_are_read(spark, stream_future)
    assert stream_future.result().inserted_rows == 1

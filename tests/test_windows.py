from datetime import datetime

import pytest

from dialhouse.clock import LOCAL_ZONE
from dialhouse.sources.windows import hour_range, recent_days, recent_hours
from tests.helpers import (
    DAY_PARTITION_SCHEMA,
    RUN_TIME,
    write_feed,
    final_plan,
    make_df,
    rows,
)


def test_recent_days_uses_calendar_dates_in_given_time_zone():
    assert recent_days(RUN_TIME, 1).partitions == (
        ("2026", "08", "31"),
        ("2026", "09", "01"),
    )
    assert recent_days(RUN_TIME, 1, LOCAL_ZONE).partitions == (
        ("2026", "09", "01"),
        ("2026", "09", "02"),
    )
    assert recent_days(RUN_TIME, 0).partitions == (("2026", "09", "01"),)


def test_recent_hours_includes_run_hour():
    assert (
        str(recent_hours(RUN_TIME, 24))
        == "25 hour partitions, 2026-08-31-22 to 2026-09-01-22"
    )


def test_hour_range_crosses_year_boundary():
    assert (
        str(hour_range(datetime(2026, 12, 31, 23, 59), 2))
        == "2 hour partitions, 2026-12-31-23 to 2027-01-01-00"
    )


@pytest.mark.parametrize(
    ("window", "length"),
    [
        (recent_days, -1),
        (recent_days, 1.5),
        (recent_days, True),
        (recent_hours, 0),
        (hour_range, 0),
    ],
)
def test_rejects_invalid_window_lengths(window, length):
    with pytest.raises(ValueError, match="whole number"):
        window(RUN_TIME, length)


def test_condition_matches_only_zero_padded_partition_values(spark):
    days_df = make_df(
        spark,
        DAY_PARTITION_SCHEMA,
        [
            ("2026", "09", "01"),
            ("2026", "9", "1"),
            ("2026", "08", "01"),
            ("2026", None, "01"),
        ],
    )
    assert rows(days_df.filter(recent_days(RUN_TIME, 1).condition())) == [
        ("2026", "09", "01")
    ]


def test_condition_prunes_partitions(spark, tmp_path):
    days_df = make_df(
        spark,
        f"n int, {DAY_PARTITION_SCHEMA}",
        [(1, "2026", "09", "01"), (2, "2026", "08", "01")],
    )
    write_feed(days_df, tmp_path)
    recent_df = (
        spark.read.schema(days_df.schema)
        .parquet(str(tmp_path))
        .filter(recent_days(RUN_TIME, 1).condition())
    )
    assert "PartitionFilters: []" not in final_plan(recent_df)
    assert "DataFilters: []" in final_plan(recent_df)

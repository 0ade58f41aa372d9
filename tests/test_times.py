import random
from datetime import UTC, datetime, timedelta, timezone

from dialhouse.clock import to_utc
from dialhouse.functions.times import instant, local_time, utc_instant
from tests.helpers import apply_column_function

TEN_AM_UTC = datetime(2026, 8, 12, 10, tzinfo=UTC)


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    inputs = [
        "2026-08-12T10:00:00Z",
        " 2026-08-12 10:00:00 ",
        "2026-08-12T12:00:00+02:00",
        "2026-08-12T12:00:00+0200",
        "2026-08-12T06:30:00-03:30",
        "2026-08-12T10:00:00.0000009Z",
    ]
    assert apply_column_function(spark, instant, inputs) == dict.fromkeys(
        inputs, TEN_AM_UTC
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_inputs = [
        *(
            None,
            "",
            "n/a",
            "now",
            "epoch",
            "YYYY-MM-DDThh:mm:ssZ",
            "[2026-08-12T10:00:00Z]",
            "2026",
            "2026-08-12",
        ),
        *(
            "2026-02-30T10:00:00Z",
            "2026-08-12T24:00:00Z",
            "2026-08-12T10:60:00Z",
            "2026-08-12T10:00",
        ),
        *(
            "2026-8-12T10:00:00Z",
            "2026-08-12T10:00:00 UTC",
            "2026-08-12T10:00:00+02",
            "2026-08-12T10:00:00Z\n",
        ),
        *("\t2026-08-12T10:00:00Z", "2026-08-12t10:00:00z", "2026-08-12T10:00:00.Z"),
        *("2026-08-12T10:00:00ZZ", "2026-08-12T10:00:00+02:00Z"),
    ]
    assert apply_column_function(spark, instant, invalid_inputs) == dict.fromkeys(
        invalid_inputs
    )


def test_date_only_string_parses_to_midnight_utc_when_enabled(spark):
    expected = {
        "2026-08-12": TEN_AM_UTC.replace(hour=0),
        "2026-13-01": None,
        "2026-08-12Z": None,
    }
    assert (
        apply_column_function(
            spark, lambda text: instant(text, date_alone=True), expected
        )
        == expected
    )


def test_timestamp_parsing_round_trips_python_isoformat(spark):
    rng = random.Random(2)
    timestamps = [
        TEN_AM_UTC + timedelta(microseconds=rng.randrange(-(10**15), 10**15))
        for _ in range(300)
    ]
    iso_strings = [
        timestamp.astimezone(
            timezone(timedelta(minutes=15 * rng.randrange(-48, 57)))
        ).isoformat(rng.choice("T "))
        for timestamp in timestamps
    ]
    assert apply_column_function(spark, instant, iso_strings) == dict(
        zip(iso_strings, timestamps)
    )


def test_local_time_ignores_session_time_zone_dst_transitions(spark):
    dst_dates = [datetime(2026, 3, 8, tzinfo=UTC), datetime(2026, 11, 1, tzinfo=UTC)]
    timestamps = [
        day + timedelta(minutes=minutes, microseconds=1)
        for day in dst_dates
        for minutes in range(0, 600, 30)
    ]
    utc_times = [timestamp.replace(tzinfo=None) for timestamp in timestamps]
    local_times = [utc_time + timedelta(hours=2) for utc_time in utc_times]
    assert apply_column_function(spark, local_time, timestamps, "timestamp") == dict(
        zip(timestamps, local_times)
    )
    assert apply_column_function(
        spark, utc_instant, utc_times, "timestamp_ntz"
    ) == dict(zip(utc_times, timestamps))


def test_to_utc_treats_naive_datetime_as_utc():
    assert to_utc(datetime(2026, 8, 12, 10)) == TEN_AM_UTC
    assert to_utc(datetime.fromisoformat("2026-08-12T12:00+02:00")).hour == 10

import random
from datetime import datetime, timedelta

from dialhouse.operators.history import sequence_events
from tests.helpers import make_df, rows


def test_sequence_events_matches_per_key_sort(spark):
    rng = random.Random(6)
    start = datetime(1969, 12, 31, 23, 55)
    times_by_key = {
        "hot": sorted(
            {start + timedelta(milliseconds=rng.randrange(600_000)) for _ in range(500)}
        ),
        "sparse": [start + timedelta(days=400 * i) for i in range(5)],
        "single": [start],
    }
    expected = [
        (key, time, row_number, next_time)
        for key, times in sorted(times_by_key.items())
        for row_number, (time, next_time) in enumerate(
            zip(times, [*times[1:], None]), start=1
        )
    ]
    events = make_df(
        spark,
        "key string, time timestamp_ntz",
        [row[:2] for row in rng.sample(expected, len(expected))],
    )
    assert rows(sequence_events(events, "key", "time")) == expected

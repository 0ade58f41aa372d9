"""Compare estimates with exact values on a skewed feed where one contact accounts for a third of the rows."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from dialhouse.audits import estimates
from tests.helpers import make_contact, contact_records, rows

SIZE = 20_000


@pytest.fixture(scope="module")
def feed() -> list[dict]:
    rng = random.Random(8)

    def make_record() -> dict:
        day = rng.choice((1, 2))
        lag = int(rng.expovariate(1 / 30_000)) - 100
        updated_at = datetime(2026, 9, day, 11, tzinfo=UTC) - timedelta(seconds=lag)
        has_valid_timestamp = rng.random() > 0.02
        ids = ["stuck", " warm", "lukewarm", " ", None, f"c{rng.randrange(SIZE)}"]
        return make_contact(
            rng.choices(ids, weights=[33, 1.3, 0.3, 2, 2, 61.4])[0],
            arrived=f"2026-09-0{day}-10",
            lastupdatetimestamp=(
                updated_at.isoformat() if has_valid_timestamp else "n/a"
            ),
            channel=rng.choice(["VOICE", "CHAT", None]),
            customerendpoint={
                "Address": f"caller {rng.randrange(3000)}" if day == 1 else None
            },
            lag=lag if has_valid_timestamp else None,
        )

    return [make_record() for _ in range(SIZE)]


@pytest.fixture(scope="module")
def records(spark, feed):
    return contact_records(spark, *feed)


def _ids(feed: list[dict]) -> Counter:
    return Counter(
        filter(None, ((record["contactid"] or "").strip() for record in feed))
    )


def test_distinct_counts_are_within_three_percent(records, feed):
    def expected_row(label: str, subset: list[dict]) -> tuple:
        callers = {record["customerendpoint"]["Address"] for record in subset} - {None}
        return (
            label,
            len(subset),
            pytest.approx(len(_ids(subset)), rel=0.03),
            pytest.approx(len(callers), rel=0.03),
        )

    daily_rows = [
        expected_row(
            f"2026-09-{day}", [record for record in feed if record["day"] == day]
        )
        for day in ("01", "02")
    ]
    assert rows(estimates.estimate_daily_coverage(records)) == [
        *daily_rows,
        expected_row("all", feed),
    ]


def test_lag_quantiles_are_within_rank_tolerance(records, feed):
    lags_by_channel = defaultdict(list)
    for record in feed:
        if record["lag"] is not None:
            lags_by_channel[record["channel"]].append(record["lag"])
    actual = rows(estimates.estimate_delivery_lag(records))
    assert [row[0] for row in actual] == [None, "CHAT", "VOICE"]
    for channel, count, count_over_24h, max_lag, *quantiles in actual:
        lags = sorted(lags_by_channel[channel])
        assert (count, count_over_24h, max_lag) == (
            len(lags),
            sum(lag > 86_400 for lag in lags),
            lags[-1],
        )
        assert [lags.index(lag) / count for lag in quantiles] == pytest.approx(
            [0.5, 0.95, 0.99], abs=0.002
        )


def test_detects_hot_keys_in_skewed_feed(records, feed):
    expected = [
        ("contact", key, pytest.approx(_ids(feed)[key], abs=SIZE / 1000))
        for key in ("stuck", "warm")
    ]
    assert rows(estimates.find_hot_keys(records)) == expected


def test_estimates_handle_empty_feed(spark):
    empty_df = contact_records(spark)
    assert rows(estimates.estimate_daily_coverage(empty_df)) == [("all", 0, 0, 0)]
    assert (
        rows(estimates.estimate_delivery_lag(empty_df))
        == rows(estimates.find_hot_keys(empty_df))
        == []
    )

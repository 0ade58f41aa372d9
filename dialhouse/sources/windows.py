"""Ranges of daily or hourly partitions to read in a scheduled run or backfill."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, tzinfo
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialhouse.clock import to_utc
from dialhouse.functions.times import instant

DAY_KEYS = ("year", "month", "day")
HOUR_KEYS = (*DAY_KEYS, "hour")


def partition_day() -> Column:
    """Return a row's partition date as a YYYY-MM-DD string, without validating it."""
    return F.concat("year", F.lit("-"), "month", F.lit("-"), "day")


def partition_hour() -> Column:
    """Return the start timestamp of a row's hourly partition, or null if its keys do not form a valid hour."""
    return instant(F.concat(partition_day(), F.lit("T"), "hour", F.lit(":00:00Z")))


@dataclass(frozen=True)
class PartitionWindow:
    """Consecutive partitions, oldest first, each stored as a tuple of zero-padded key values."""

    keys: tuple[str, ...]
    partitions: tuple[tuple[str, ...], ...]

    def condition(self) -> Column:
        """Build a partition-pruning filter, with one predicate per day (hourly windows) or month (daily windows)."""
        *parent_keys, leaf_key = self.keys
        predicates = []
        for parent_values, group in groupby(
            self.partitions, key=lambda partition: partition[:-1]
        ):
            parent_filters = [
                f"{key} = '{value}'" for key, value in zip(parent_keys, parent_values)
            ]
            leaf_values = ", ".join(f"'{partition[-1]}'" for partition in group)
            predicates.append(
                f"({' AND '.join(parent_filters)} AND {leaf_key} IN ({leaf_values}))"
            )
        return F.expr(" OR ".join(predicates))

    def glob(self, *, named: bool = True) -> str:
        """Build a glob for the partitions: ``year=2026/month=08/...`` if ``named``, otherwise ``2026/08/...``."""
        folders = (
            "/".join(
                f"{key}={value}" if named else value
                for key, value in zip(self.keys, partition)
            )
            for partition in self.partitions
        )
        return "{" + ",".join(folders) + "}"

    def __str__(self) -> str:
        first, last = ("-".join(self.partitions[index]) for index in (0, -1))
        return f"{len(self.partitions)} {self.keys[-1]} partitions, {first} to {last}"


def _validate_count(name: str, value: int, minimum: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


def _build_window(
    keys: tuple[str, ...], start: datetime, step: timedelta, num_partitions: int
) -> PartitionWindow:
    timestamps = (start + step * offset for offset in range(num_partitions))
    return PartitionWindow(
        keys,
        tuple(tuple(f"{ts:%Y %m %d %H}".split()[: len(keys)]) for ts in timestamps),
    )


def recent_days(
    run_time: datetime, lookback_days: int, zone: tzinfo = UTC
) -> PartitionWindow:
    """Return a window covering the run date in ``zone`` and the preceding ``lookback_days`` days."""
    _validate_count("lookback_days", lookback_days, 0)
    start = to_utc(run_time).astimezone(zone) - timedelta(days=lookback_days)
    return _build_window(DAY_KEYS, start, timedelta(days=1), lookback_days + 1)


def recent_hours(run_time: datetime, lookback_hours: int) -> PartitionWindow:
    """Return a window covering the run's UTC hour and the preceding ``lookback_hours`` hours."""
    _validate_count("lookback_hours", lookback_hours, 1)
    return hour_range(
        to_utc(run_time) - timedelta(hours=lookback_hours), lookback_hours + 1
    )


def hour_range(first_hour: datetime, hours: int) -> PartitionWindow:
    """Return a window of ``hours`` UTC hours, starting with the one that contains ``first_hour``."""
    _validate_count("hours", hours, 1)
    return _build_window(HOUR_KEYS, to_utc(first_hour), timedelta(hours=1), hours)

"""Parse timestamps and convert between instants (``timestamp_ltz``) and wall-clock times (``timestamp_ntz``)."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialhouse.clock import LOCAL_OFFSET
from dialhouse.functions.logic import as_column
from dialhouse.functions.text import is_full_match

# Components of the ISO 8601 timestamp format used by the feeds.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:?\d\d)"

_EPOCH = datetime(1970, 1, 1)


def instant(text: Column | str, *, date_alone: bool = False) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ltz``, assuming UTC if it has no offset.

    Placeholders and invalid dates return null. Date-only strings also return null unless
    ``date_alone`` is set, in which case they are parsed as midnight UTC.
    """
    text = F.trim(text)
    suffix = F.when(
        is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN), ""
    ).when(is_full_match(text, _DATE_PATTERN + _TIME_PATTERN), "Z")
    if date_alone:
        suffix = suffix.when(is_full_match(text, _DATE_PATTERN), "T00:00:00Z")
    return F.concat(text, suffix).try_cast("timestamp_ltz")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime, dropping its time zone without conversion."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def local_time(moment: Column | str) -> Column:
    """Convert an instant to local wall-clock time. Epoch arithmetic avoids depending on the session time zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(moment),
        timestamp_ntz_literal(_EPOCH + LOCAL_OFFSET),
    )


def utc_instant(utc_time: Column | str) -> Column:
    """Convert a UTC wall-clock time to ``timestamp_ltz``."""
    return F.concat(as_column(utc_time).cast("string"), F.lit("Z")).try_cast(
        "timestamp_ltz"
    )


def ntz_to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01, with no time zone adjustment."""
    return (as_column(timestamp) - timestamp_ntz_literal(_EPOCH)).cast("bigint")

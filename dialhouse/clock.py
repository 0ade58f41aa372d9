"""Time zone and timing helpers. Sources use UTC; users and the contact table use local time."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta, timezone

LOCAL_OFFSET = timedelta(hours=2)
LOCAL_ZONE = timezone(LOCAL_OFFSET)


def to_utc(timestamp: datetime | None = None) -> datetime:
    """Convert a timestamp to UTC, defaulting to now. Naive timestamps are treated as UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


@contextmanager
def timed(seconds: dict[str, float], stage: str) -> Iterator[None]:
    """Add the block's elapsed time to ``seconds[stage]``."""
    start = time.monotonic()
    yield
    seconds[stage] = seconds.get(stage, 0) + time.monotonic() - start

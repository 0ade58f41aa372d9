"""Streaming loads that keep the target tables up to date as files arrive.

There is no lookback window or watermark, so late files are always loaded. The target table itself is the
state, and every merge is idempotent, so an interrupted batch is safe to replay.
Each function processes the available files and returns or, if ``every`` is set, keeps running. Rows are
timestamped with their batch's processing time, or with ``run_time`` if provided.
"""

from datetime import datetime, timedelta

from dialhouse.feeds import analytics, evaluations
from dialhouse.feeds.documents import make_multi_layout_transform
from dialhouse.operators.merge import insert_absent, upsert
from dialhouse.plans.contact_load import contact_load
from dialhouse.plans.staged_load import StagedLoad
from dialhouse.sources.folders import FeedFolder, FeedTable
from dialhouse.warehouse.target import LoadReport, Target


def stream_contacts(
    source: FeedFolder | FeedTable,
    target: Target,
    *,
    keep_versions: bool = False,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    run_time: datetime | None = None,
) -> LoadReport:
    """Upsert the latest version of each incoming contact or, with ``keep_versions``, store every version once."""
    load = contact_load(
        target,
        latest_only=not keep_versions,
        keep_versions=keep_versions,
        run_time=run_time,
    )
    return load.follow(source, files_per_batch=files_per_batch, every=every)


def stream_evaluations(
    source: FeedFolder | FeedTable,
    target: Target,
    *,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    run_time: datetime | None = None,
) -> LoadReport:
    """Upsert incoming evaluations. A multi-day batch is equivalent to loading each day in order."""
    transform = make_multi_layout_transform(evaluations.last_delivered, run_time)
    load = StagedLoad(
        target, evaluations.business_id, transform, upsert(evaluations.ID)
    )
    return load.follow(source, files_per_batch=files_per_batch, every=every)


def stream_analytics(
    source: FeedFolder | FeedTable,
    target: Target,
    *,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    run_time: datetime | None = None,
) -> LoadReport:
    """Insert each contact's first analytics record. A multi-day batch is equivalent to loading each day in order."""
    transform = make_multi_layout_transform(analytics.first_delivered, run_time)
    load = StagedLoad(
        target, analytics.business_id, transform, insert_absent(analytics.ID)
    )
    return load.follow(source, files_per_batch=files_per_batch, every=every)

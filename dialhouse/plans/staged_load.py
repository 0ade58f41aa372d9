"""The workflow shared by all loads: find the new rows, prepare a batch, stage it and merge it."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dialhouse.clock import timed
from dialhouse.operators.merge import MergeRule
from dialhouse.session import WIDE_ROW_SETTINGS, session_settings, split_settings
from dialhouse.sources.folders import FeedFolder, FeedTable
from dialhouse.sources.new_files import FileBatch, FileLedger, process_batches
from dialhouse.sources.windows import PartitionWindow
from dialhouse.warehouse.target import Inspection, LoadReport, Target

log = logging.getLogger(__name__)

type Source = DataFrame | FeedFolder | FeedTable

# Keep splits small: each task sorts all its records, which are about 20x larger in memory than in Parquet.
SOURCE_BYTES_PER_TASK = 8 << 20


def switch(value: bool | str) -> bool:
    """Parse a boolean job flag. Only true and false are accepted, so a typo cannot trigger a full reload."""
    normalized = str(value).strip().lower()
    if normalized not in ("true", "false"):
        raise ValueError(f"a switch must be true or false, not {value!r}")
    return normalized == "true"


@dataclass(frozen=True)
class StagedLoad:
    """A stage-and-merge load for a single feed.

    ``business_id`` returns a source row's business key, and ``prepare`` transforms the source DataFrames, one
    per schema, into the rows to stage. The ``before_staging`` hook receives the source rows and ``before_merge``
    the staged rows. Without a ``rule``, the load stops after staging.
    """

    target: Target
    business_id: Callable[[DataFrame], Column]
    prepare: Callable[..., DataFrame]
    rule: MergeRule | None
    before_staging: Inspection | None = None
    before_merge: Inspection | None = None
    empty_staging: bool = False
    detailed_metrics: bool = True

    def run(
        self, source: Source, window: PartitionWindow | None, *, reread: bool = False
    ) -> LoadReport:
        """Load the partitions in ``window``, or all partitions if it is None.

        Folder and table sources are read incrementally, skipping already loaded files, unless ``reread`` is set.
        """
        log.info("%s: reading %s", self.target.name, window or "all partitions")
        if isinstance(source, DataFrame):
            return self.load_batch(
                source.filter(window.condition()) if window else source
            )
        return (
            self.load_batch(*source.layouts(window))
            if reread
            else self._load_new_files(source, window)
        )

    def follow(
        self,
        source: FeedFolder | FeedTable,
        *,
        files_per_batch: int | None = None,
        every: timedelta | None = None,
    ) -> LoadReport:
        """Load all new files as a stream. Tables are polled, since streams cannot track catalog partitions."""
        total = LoadReport()

        def process_batch(batch: DataFrame, _: int) -> None:
            nonlocal total
            total += self.load_batch(batch)

        if isinstance(source, FeedTable):
            total = self._load_new_files(source, None, files_per_batch)
            while every:
                time.sleep(every.total_seconds())
                self._load_new_files(source, None, files_per_batch)
        elif (stream := source.stream(files_per_batch, retry_every=every)) is not None:
            # A file stream takes its split settings from the session that opened it, not from its own session.
            with session_settings(
                source.spark, split_settings(source.spark, SOURCE_BYTES_PER_TASK)
            ):
                process_batches(
                    stream,
                    f"{self.target.progress_folder(source.path)}/stream",
                    process_batch,
                    every=every,
                )
        return total

    def load_batch(self, *source_dfs: DataFrame) -> LoadReport:
        """Load a batch of source rows. If no row has a business key, no table is modified."""
        timings, loadable_dfs, skipped_count = {}, [], 0
        with timed(timings, "read"):
            for df in source_dfs:
                if df.filter(F.isnotnull(self.business_id(df))).isEmpty():
                    skipped_count += df.count()
                else:
                    loadable_dfs.append(df)
        report = LoadReport(
            source_rows=skipped_count, missing_id_rows=skipped_count, seconds=timings
        )
        if loadable_dfs:
            report += self._stage_and_merge(loadable_dfs)
        log.info("%s: %s", self.target.name, report.summary(self.detailed_metrics))
        return report

    def _load_new_files(
        self,
        source: FeedFolder | FeedTable,
        window: PartitionWindow | None,
        files_per_batch: int | None = None,
    ) -> LoadReport:
        """Retry any unfinished batch, ignoring ``window``, then load new files. Mark files done only once merged."""
        ledger = FileLedger(source.spark, self.target.progress_folder(source.path))
        total = LoadReport()
        if pending_batch := ledger.unfinished():
            total += self.load_batch(*source.layouts(None, pending_batch.files))
            ledger.commit()
        for files in ledger.unseen(source.files(window), files_per_batch):
            ledger.begin(FileBatch(files))
            total += self.load_batch(*source.layouts(window, files))
            ledger.commit()
        return total

    def _stage_and_merge(self, source_dfs: Sequence[DataFrame]) -> LoadReport:
        # Counts are observed during the write to avoid an extra scan. They are for reporting only and
        # never drive control flow, since a task retried after executor loss is counted twice.
        observed_dfs = []
        observations = [Observation() for _ in source_dfs]
        for df, obs in zip(source_dfs, observations):
            if self.before_staging:
                self.before_staging(df)
            null_ids = F.count_if(F.isnull(self.business_id(df)))
            observed_dfs.append(
                df.observe(
                    obs,
                    F.count("*").alias("source_rows"),
                    null_ids.alias("missing_id_rows"),
                )
            )
        spark = source_dfs[0].sparkSession
        with (
            session_settings(
                spark, WIDE_ROW_SETTINGS | split_settings(spark, SOURCE_BYTES_PER_TASK)
            ),
            session_settings(spark, _shuffle_settings(source_dfs)),
        ):
            report = self.target.load(
                self.prepare(*observed_dfs),
                self.rule,
                before_merge=self.before_merge,
                empty_staging=self.empty_staging,
            )
        return sum((LoadReport(**obs.get) for obs in observations), report)


def _shuffle_settings(source_dfs: Sequence[DataFrame]) -> dict[str, str]:
    """Return settings that scale shuffle partitions so that no task sorts more data than a scan task.

    The count is doubled for multiple source schemas, since their rows are sorted again in the common schema.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = min(len(source_dfs), 2) * sum(
        df.select().rdd.getNumPartitions() for df in source_dfs
    )
    return (
        {conf_key: str(num_partitions)}
        if num_partitions > int(source_dfs[0].sparkSession.conf.get(conf_key))
        else {}
    )

"""Incremental file processing, tracked by a ledger in scheduled runs and by Spark checkpoints in streams."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from itertools import batched, chain
from uuid import uuid4

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from dialhouse.session import session_settings
from dialhouse.storage import Storage, escape_glob

# Process large backlogs in batches of this many files to limit rework after an interruption.
FILES_PER_BATCH = 50_000

_DAY_PARTITION_PATTERN = re.compile(r"(\d{4})/(?:month=)?(\d\d)/(?:day=)?(\d\d)/")


@dataclass(frozen=True)
class FileBatch:
    """A batch of files, plus any metadata the job needs to resume it after an interruption."""

    files: Sequence[str]
    note: str = ""

    @property
    def days(self) -> tuple[str, str]:
        """The earliest and latest partition dates in the file paths. A path without a date sorts first."""
        days = [
            "".join(match.groups()) if match else "0"
            for match in map(_DAY_PARTITION_PATTERN.search, self.files)
        ]
        return min(days), max(days)


class FileLedger:
    """Tracks the files a job has processed, with one small manifest per batch in ``folder``.

    Each manifest is named after the date range of its files, and a run reads only the manifests that overlap
    the dates it listed. This avoids loading the full history but still detects late files with old timestamps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark, folder)
        self._open = f"{folder}/unfinished.json"
        self._done = f"{folder}/done"

    def unseen(
        self, files: Iterable[str], per_batch: int | None = None
    ) -> Iterator[Sequence[str]]:
        """Return the ``files`` not in any committed batch, batched lazily to bound memory use."""
        new_files = chain.from_iterable(
            map(self._without_known, batched(files, FILES_PER_BATCH))
        )
        return batched(new_files, per_batch or FILES_PER_BATCH)

    def unfinished(self) -> FileBatch | None:
        """Return the batch that was started but not committed, if any."""
        if not self._storage.exists(self._open):
            return None
        return FileBatch(**json.loads(self._storage.read_text(self._open)))

    def begin(self, batch: FileBatch) -> None:
        self._storage.write_new(self._open, json.dumps(asdict(batch)))

    def commit(self) -> None:
        self._storage.move(
            self._open,
            f"{self._done}/{'-'.join(self.unfinished().days)}-{uuid4().hex}.json",
        )

    def _without_known(self, files: Sequence[str]) -> Sequence[str]:
        min_day, max_day = FileBatch(files).days
        day_ranges = {
            name: name.split("-") for name in self._storage.find(self._done, "*.json")
        }
        overlapping = (
            name
            for name, (start, end, _) in day_ranges.items()
            if start <= max_day and min_day <= end
        )
        manifest_paths = [escape_glob(f"{self._done}/{name}") for name in overlapping]
        if not manifest_paths:
            return files
        processed_df = (
            self._spark.read.schema("files array<string>")
            .json(manifest_paths)
            .selectExpr("explode(files) AS file")
        )
        listed_df = self._spark.createDataFrame(pa.table({"file": files}))
        return sorted(
            file
            for (file,) in listed_df.join(processed_df, "file", "left_anti").collect()
        )


def process_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, int], None],
    *,
    every: timedelta | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``batch_handler(batch_df, batch_id)`` on each new micro-batch, resuming from ``checkpoint_path``.

    Returns once all available data is processed or, if ``every`` is set, polls at that interval until stopped.
    A batch is committed only after ``batch_handler`` returns. An interrupted batch is replayed with the same
    files and batch ID, so ``batch_handler`` must be idempotent. ``settings`` are Spark SQL settings that apply
    to this stream only.
    """
    errors: list[Exception] = []

    def handle_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        handle_and_capture_error
    )
    with session_settings(stream_df.sparkSession, settings or {}):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark keeps only the text of a Python exception; re-raise the original so callers can catch it.
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()

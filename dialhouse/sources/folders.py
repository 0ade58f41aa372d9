"""Readers and writers for the Parquet folders that feeds append to."""

import hashlib
import re
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from dialhouse.quoting import is_one_of
from dialhouse.session import WIDE_ROW_SETTINGS, session_settings
from dialhouse.sources.footers import group_files_by_schema
from dialhouse.sources.new_files import FILES_PER_BATCH
from dialhouse.sources.windows import HOUR_KEYS, PartitionWindow
from dialhouse.storage import Storage, escape_glob

# Overrides maxFileAge, which by default skips files over a week older than the newest file the stream has seen.
NEVER_TOO_OLD = "36500d"

# A Parquet row group is read by a single task. At the default size, a whole busy day fits in one row group.
RECORDS_PER_ROW_GROUP = 10_000

# Spark may put either one slash or three after a URI scheme.
_SCHEME = "^[^/]*/+"


class SchemaConflictError(ValueError):
    """Raised when files have incompatible types for the same column."""


def combined_schema(spark: SparkSession, folders: Sequence[str]) -> StructType | None:
    """Return the merged schema of the files directly under ``folders``, or None if there are no files."""
    try:
        return (
            spark.read.option("mergeSchema", True).parquet(*folders).schema
            if folders
            else None
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            raise SchemaConflictError(
                f"the files in and beside {folders[0]} differ in a column's type"
            ) from error
        raise


def with_string_partition_keys(schema: StructType, keys: Sequence[str]) -> StructType:
    """Return the schema with partition keys last, typed as strings so that ``month=08`` keeps its leading zero."""
    data_fields = [field for field in schema if field.name not in keys]
    return StructType(data_fields + [StructField(key, StringType()) for key in keys])


def partition_glob(keys: Sequence[str]) -> str:
    """Build a glob pattern that matches all partition folders but not sibling working folders."""
    return "/".join(f"{key}=*" for key in keys)


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the fully qualified storage location of a catalog table."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    ).collect()
    locations = [row["data_type"] for row in details if row["col_name"] == "Location"]
    if not locations:
        raise ValueError(f"{table} is not a table over a folder")
    return Storage(spark, locations[-1]).qualified(locations[-1])


def folder_digest(spark: SparkSession, folder: str) -> str:
    """Return a short hash of the folder's fully qualified path, so equivalent paths share a digest."""
    return hashlib.sha256(
        Storage(spark, folder).qualified(folder).encode()
    ).hexdigest()[:16]


@dataclass(frozen=True)
class FeedFolder:
    """A folder of Parquet files, either unpartitioned or partitioned as ``year=/month=/day=[/hour=]``.

    Without a ``schema``, each run merges the schemas of the files it reads. Files with incompatible types are
    split into separate *layouts*. A ``source_file`` column with the input file path is added if missing.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def read(self, window: PartitionWindow | None = None) -> DataFrame | None:
        """Read the window (default: all partitions), which must have one layout. Return None if there are no files."""
        layouts = self.layouts(window)
        if len(layouts) > 1:
            raise SchemaConflictError(
                f"{self.path} holds {len(layouts)} layouts; read them one by one"
            )
        return next(iter(layouts), None)

    def layouts(
        self, window: PartitionWindow | None = None, files: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Return one DataFrame per layout, reading ``files`` if given, otherwise the window or all partitions."""
        keys = self._partition_keys()
        paths = list(map(escape_glob, files or self._partitions(keys, window)))
        try:
            schema = self.schema or combined_schema(self.spark, paths)
            paths_by_schema = {schema: paths} if schema and paths else {}
        except SchemaConflictError:
            paths_by_schema = defaultdict(list)
            for schema, group in self._with_schemas(
                group_files_by_schema(self.spark, files or list(self.files(window)))
            ):
                paths_by_schema[schema] += map(escape_glob, group)
        return [
            self._load(self.spark.read, schema, keys, paths)
            for schema, paths in paths_by_schema.items()
        ]

    def files(self, window: PartitionWindow | None = None) -> Iterator[str]:
        """Yield the data files in the window (default: all partitions)."""
        for folder in self._partitions(self._partition_keys(), window):
            yield from self._data_files(folder)

    def stream(
        self, files_per_batch: int | None = None, retry_every: timedelta | None = None
    ) -> DataFrame | None:
        """Stream the folder as one layout. If it has no files, poll at the ``retry_every`` interval or return None."""
        while not any(self.files()):
            if not retry_every:
                return None
            time.sleep(retry_every.total_seconds())
        keys = self._partition_keys()
        schema = self.schema or combined_schema(
            self.spark, list(map(escape_glob, self._partitions(keys, None)))
        )
        files_per_batch = files_per_batch or FILES_PER_BATCH
        reader = self.spark.readStream.options(
            maxFileAge=NEVER_TOO_OLD, maxFilesPerTrigger=files_per_batch
        )
        # Use a glob so the stream also picks up partitions created later.
        return self._load(
            reader, schema, keys, [f"{escape_glob(self.path)}/{partition_glob(keys)}"]
        )

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    def _partitions(
        self, keys: tuple[str, ...], window: PartitionWindow | None
    ) -> list[str]:
        """List partition folders, pruned to the window so that the cost does not grow with history."""
        if window and keys != window.keys and any(self.files()):
            raise _not_partitioned_error(self.path, window)
        if not keys:
            if any(self._data_files(self.path)):
                return [self.path]
            if self._storage.find(self.path, "[0-9]*"):
                raise ValueError(
                    f"the folders in {self.path} are not named year=...; register them as a table"
                )
            return []
        pattern = window.glob() if window else partition_glob(keys)
        return [
            f"{self.path}/{partition}"
            for partition in self._storage.find(self.path, pattern)
        ]

    def _data_files(self, folder: str) -> Iterator[str]:
        return (
            file
            for file in self._storage.files_in(folder)
            if not re.search("/[_.][^/]*$", file)
        )

    def _with_schemas(
        self, groups: Sequence[list[str]]
    ) -> list[tuple[StructType, list[str]]]:
        """Pair each file group with a merged schema, sampling one file per group and bisecting on conflicts."""
        try:
            schema = combined_schema(
                self.spark, [escape_glob(group[0]) for group in groups]
            )
        except SchemaConflictError:
            return self._with_schemas(groups[: len(groups) // 2]) + self._with_schemas(
                groups[len(groups) // 2 :]
            )
        return [(schema, group) for group in groups if schema]

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType,
        keys: Sequence[str],
        paths: Sequence[str],
    ) -> DataFrame:
        reader = reader.schema(with_string_partition_keys(schema, keys))
        if not keys:
            return _with_source_file(reader.parquet(*paths))
        directly_in_partition = F.col("_metadata.file_path").rlike(
            f"/{keys[-1]}=[^/]*/[^/]*$"
        )
        return _with_source_file(
            reader.option("basePath", self.path)
            .parquet(*paths)
            .filter(directly_in_partition)
        )

    def _partition_keys(self) -> tuple[str, ...]:
        """Infer the partition keys from the first partition path that contains a file."""
        storage = self._storage

        def find_partition_depth(folder: str, depth: int) -> int | None:
            subfolders = (
                storage.find(folder, f"{HOUR_KEYS[depth]}=*")
                if depth < len(HOUR_KEYS)
                else []
            )
            if not subfolders:
                return depth if storage.find(folder, "[!_.]*") else None
            depths = (
                find_partition_depth(f"{folder}/{subfolder}", depth + 1)
                for subfolder in subfolders
            )
            return next(filter(None, depths), None)

        return HOUR_KEYS[: find_partition_depth(self.path, 0) or 0]


@dataclass(frozen=True)
class FeedTable:
    """A feed backed by a catalog table. Only registered partitions are read, regardless of their location.

    Loads accept it in place of a ``FeedFolder``.
    """

    spark: SparkSession
    name: str

    @cached_property
    def path(self) -> str:
        return get_table_location(self.spark, self.name)

    def layouts(
        self, window: PartitionWindow | None = None, files: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Read the window (default: all partitions) as one layout. If ``files`` is given, only those are opened."""
        rows = self._registered(window)
        if files:
            rows = rows.filter(
                is_one_of(
                    f"regexp_replace(_metadata.file_path, '{_SCHEME}', '')", files
                )
            )
        return [_with_source_file(rows)]

    def files(self, window: PartitionWindow | None = None) -> list[str]:
        return sorted(
            re.sub(_SCHEME, "", file) for file in self._registered(window).inputFiles()
        )

    def _registered(self, window: PartitionWindow | None) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        if not window:
            return self.spark.table(self.name)
        keys = {
            column.name.lower()
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        }
        if not keys >= set(window.keys):
            raise _not_partitioned_error(self.name, window)
        return self.spark.table(self.name).filter(window.condition())


def _not_partitioned_error(source: str, window: PartitionWindow) -> ValueError:
    return ValueError(
        f"{source} must be partitioned by {', '.join(window.keys)} to be read in part"
    )


def _with_source_file(rows: DataFrame) -> DataFrame:
    if "source_file" in map(str.lower, rows.columns):
        return rows
    return rows.withColumn("source_file", F.col("_metadata.file_path"))


def write_partitioned(rows: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Append rows to a Parquet folder, limiting the row group size so that reads split evenly across tasks."""
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    writer = rows.hint("rebalance", *keys).write.mode("append").partitionBy(*keys)
    with session_settings(rows.sparkSession, WIDE_ROW_SETTINGS):
        writer.option("parquet.block.row.count.limit", RECORDS_PER_ROW_GROUP).parquet(
            folder
        )


def append_idempotent(
    rows: DataFrame, folder: str, marker_path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a Parquet folder exactly once, even if the call is retried after a failure at any point.

    Rows are written to a staging folder hidden from readers. A commit marker at ``marker_path`` records that
    folder before any file is moved into place. A retry finds the marker and moves the remaining files.
    """
    spark = rows.sparkSession
    storage = Storage(spark, folder)
    marker_storage = Storage(spark, marker_path)
    staging_folder = None
    if not marker_storage.exists(marker_path):
        staging_folder = storage.work_folder(f"{folder}/_pending")
        write_partitioned(rows, staging_folder.path, partition_by)
        marker_storage.write_new(marker_path, staging_folder.name)
    staging_path = f"{folder}/_pending/{marker_storage.read_text(marker_path)}"
    files = storage.find(staging_path, "*/" * len(partition_by) + "part-*")
    storage.move_all({f"{staging_path}/{file}": f"{folder}/{file}" for file in files})
    if staging_folder:
        staging_folder.discard()

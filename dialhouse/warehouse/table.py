"""Parquet catalog tables with atomic commits.

Spark cannot ``MERGE INTO`` plain Parquet, and overwriting a folder exposes partial writes. Each commit
therefore writes new partition folders alongside the old ones and then publishes a new manifest::

    <table>/rows/stored_by=<write>/stored_in=<partition>/    immutable data files
    <table>/keys/stored_by=<write>/                          index: each row's indexed columns and folder
    <table>/versions/0000000007.json                         manifest: the table's columns and active folders

In the catalog, ``<table>`` is a view of the active partitions. Superseded folders are retained for running readers.
"""

import json
import posixpath
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialhouse.clock import timed
from dialhouse.operators.merge import MergeRule
from dialhouse.operators.schema import align_to_schema
from dialhouse.quoting import identifier, is_one_of, literal
from dialhouse.session import scratch_folder, session_settings
from dialhouse.sources.folders import folder_digest
from dialhouse.storage import Storage, WorkFolder, escape_glob
from dialhouse.warehouse.layout import STAGING_SUFFIX, TableLayout
from dialhouse.warehouse.registration import PART, WRITE, register_table, show_folders
from dialhouse.warehouse.target import Inspection, LoadReport

DEFAULT_DATABASE = "dialhouse"
# Above this many wide rows, Spark's size estimate is not trusted for broadcasting their join keys.
MAX_BROADCAST_KEYS = 1_000_000

# Staging data is fully scanned and short-lived, so dictionary encoding and statistics are not worth the write cost.
_PLAIN_FILES = dict.fromkeys(
    (
        "parquet.enable.dictionary",
        "parquet.column.statistics.enabled",
        "parquet.size.statistics.enabled",
    ),
    "false",
)

# Evaluated per row, so avoid a regex: one anchored at the end of the path would backtrack from every character.
_FOLDER = (
    "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2) AS folder"
)


class ConcurrentModificationError(RuntimeError):
    """Raised when another job commits to the table first. This job's pending commit is aborted."""


@dataclass(frozen=True)
class Version:
    """A committed table version. ``created_in`` is the number of the version that (re)created the table."""

    number: int
    created_in: int
    layout: TableLayout
    folders: Sequence[str]

    @classmethod
    def from_json(cls, text: str) -> "Version":
        values = json.loads(text)
        return cls(**values | {"layout": TableLayout(**values["layout"])})


class Warehouse:
    """A catalog database and the folder that holds its tables."""

    _scratch: list["Warehouse"] = []

    def __init__(
        self, spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE
    ):
        self.spark, self.database = spark, database
        self.storage = Storage(spark, folder)
        self.folder = self.storage.qualified(folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {literal(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse for running jobs on table copies. ``drop_scratch`` drops them all."""
        cls._scratch.append(
            cls(spark, scratch_folder(spark, "warehouse"), f"dialhouse_{uuid4().hex}")
        )
        return cls._scratch[-1]

    @classmethod
    def drop_scratch(cls) -> None:
        while cls._scratch:
            warehouse = cls._scratch.pop()
            warehouse.spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")

    def table(self, name: str) -> "Table":
        return Table(self, name)


class Table:
    """A table pinned to the version last opened, refreshed or committed through this instance.

    Only one writer at a time is supported. A conflicting commit raises ``ConcurrentModificationError``.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.name = warehouse, name
        self.catalog_name = f"{identifier(warehouse.database)}.{identifier(name)}"
        self.folder = f"{warehouse.folder}/{name}"
        self._spark = warehouse.spark
        self._storage = warehouse.storage
        self._rows, self._keys, self._versions = (
            f"{self.folder}/{subdir}" for subdir in ("rows", "keys", "versions")
        )
        self._version: Version | None = None
        self._own_writes: list[WorkFolder] = []
        self.refresh()

    @property
    def exists(self) -> bool:
        return self._version is not None

    @property
    def version(self) -> Version:
        if self._version is None:
            raise LookupError(
                f"{self.folder} holds no table; create the warehouse tables first"
            )
        return self._version

    @property
    def layout(self) -> TableLayout:
        return self.version.layout

    @property
    def folders(self) -> Sequence[str]:
        return self.version.folders

    @cached_property
    def staging(self) -> "Table":
        return self.warehouse.table(self.name + STAGING_SUFFIX)

    def refresh(self) -> None:
        """Load the latest version. This also completes a commit that was interrupted before its catalog update."""
        while (manifests := self._storage.find(self._versions, "*.json")) and manifests[
            -1
        ] >= _version_file_name(self._next_number):
            self._adopt(
                Version.from_json(
                    self._storage.read_text(f"{self._versions}/{manifests[-1]}")
                )
            )

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given folders. Later commits do not affect the result."""
        return self._scan(
            self._rows, self.folders if folders is None else folders, self.layout.schema
        )

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of one of the table's folders."""
        return self._storage.usage(f"{self._rows}/{folder}")

    def superseded(self) -> list[str]:
        """List superseded folders and manifests. They are safe to expire once no job or reader is running."""
        active_paths = {f"versions/{_version_file_name(self.version.number)}"}
        active_paths.update(
            *(
                (f"rows/{folder}", f"keys/{posixpath.dirname(folder)}")
                for folder in self.folders
            )
        )
        all_paths = self._storage.find(
            self.folder, f"{{rows/*/{PART}=*,keys/*,versions/*.json}}"
        )
        return [
            f"{self.folder}/{path}" for path in all_paths if path not in active_paths
        ]

    def progress_folder(self, source: str) -> str:
        """Return the checkpoint folder tracking files loaded from ``source``. A recreated table gets a new one."""
        self.refresh()
        return f"{self.folder}/progress/{self.version.created_in}-{folder_digest(self._spark, source)}"

    def create(self, layout: TableLayout, rows: DataFrame | None = None) -> None:
        """Create the table, replacing any existing one."""
        folders, _ = ([], 0) if rows is None else self._write(rows, layout)
        self._publish(Version(self._next_number, self._next_number, layout, folders))

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Append any of ``columns`` missing from the schema. They are null for existing rows."""
        new_columns = {
            name: dtype
            for name, dtype in columns.items()
            if name not in self.layout.columns
        }
        if new_columns:
            self._change(
                layout=replace(
                    self.layout, columns={**self.layout.columns, **new_columns}
                )
            )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, and return the number of rows written."""
        return self.exchange(self.folders, rows)

    def exchange(self, old_folders: Collection[str], rows: DataFrame) -> int:
        """Atomically replace ``old_folders`` with ``rows``, and return the number of rows written."""
        new_folders, row_count = self._write(rows, self.layout)
        if new_folders or old_folders:
            self._change(
                folders=sorted(set(self.folders).difference(old_folders)) + new_folders
            )
        return row_count

    def empty(self) -> None:
        if self.folders:
            self._change(folders=[])

    def merge(
        self, batch_df: DataFrame, rule: MergeRule, batch_row_count: int | None = None
    ) -> LoadReport:
        """Merge a batch. Its keys are looked up in the index, and only folders with rows to replace are rewritten.

        The batch is read several times, so it should be materialized. It is counted unless ``batch_row_count`` is given.
        """
        batch_row_count = (
            batch_df.count() if batch_row_count is None else batch_row_count
        )
        incoming_df = rule.incoming(_align_to_layout(batch_df, self.layout))
        columns = rule.deciding_columns
        matched_folders, rewrite_stats = self.folders, []
        if matched_folders and rule.replaces:
            by_folder = rule.verdicts(
                self._index(matched_folders, columns), incoming_df
            ).groupBy("folder")
            counts_df = by_folder.agg(
                *(F.count_if(name).alias(name) for name in ("matched", "replaced")),
                F.count("*"),
            )
            with _limit_broadcasts(self._spark, batch_row_count):
                match_stats = counts_df.filter("matched > 0").collect()
            matched_folders = [row.folder for row in match_stats]
            rewrite_stats = [row for row in match_stats if row.replaced]
        inserts_df = (
            rule.absent(self._index(matched_folders, columns), incoming_df)
            if matched_folders
            else incoming_df
        )
        if not rewrite_stats:
            return LoadReport(inserted_rows=self.exchange([], inserts_df))
        folders, _, replaced_counts, existing_counts = zip(*rewrite_stats)
        with _limit_broadcasts(self._spark, max(batch_row_count, sum(existing_counts))):
            written_count = self.exchange(
                folders,
                rule.updated(self.read(folders), incoming_df).unionByName(inserts_df),
            )
        return LoadReport(
            inserted_rows=written_count - sum(existing_counts),
            replaced_rows=sum(replaced_counts),
        )

    def load(
        self,
        batch_df: DataFrame,
        rule: MergeRule | None,
        *,
        before_merge: Inspection | None = None,
        empty_staging: bool = False,
    ) -> LoadReport:
        """Overwrite the staging table with the batch and, if a rule is given, merge it into this table."""
        self.refresh()
        self.staging.refresh()
        timings, report = {}, LoadReport()
        with timed(timings, "stage"), session_settings(
            batch_df.sparkSession, _PLAIN_FILES
        ):
            staged_count = self.staging.replace(batch_df)
        if rule:
            staged_df = self.staging.read()
            if before_merge:
                before_merge(staged_df)
            with timed(timings, "merge"):
                report = self.merge(staged_df, rule)
            if empty_staging:
                self.staging.empty()
        self.staging.discard_own_superseded()
        return replace(report, staged_rows=staged_count, seconds=timings)

    def discard_own_superseded(self) -> None:
        """Delete superseded folders written by this instance. Only safe for tables with no other readers."""
        active_writes = set(map(posixpath.dirname, self.folders))
        for write in self._own_writes:
            if write.name not in active_writes:
                write.discard()
        self._own_writes = [
            write for write in self._own_writes if write.name in active_writes
        ]

    @property
    def _next_number(self) -> int:
        return self._version.number + 1 if self._version else 1

    def _scan(
        self, root: str, folders: Collection[str], schema: StructType
    ) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(escape_glob(f"{root}/{folder}") for folder in folders)
        )

    def _index(self, folders: Collection[str], columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` and each row's ``folder`` from ``folders``, using only the index if it covers them."""
        if not set(columns) <= set(self.layout.indexed):
            return self.read(folders).selectExpr(*columns, _FOLDER)
        schema = StructType([self.layout.schema[column] for column in columns]).add(
            "folder", "string"
        )
        return self._scan(
            self._keys, set(map(posixpath.dirname, folders)), schema
        ).filter(is_one_of("folder", folders))

    def _write(self, rows: DataFrame, layout: TableLayout) -> tuple[list[str], int]:
        """Write rows to new, uncommitted folders, and return those folders and the row count."""
        rows = _align_to_layout(rows, layout)
        observation = Observation()
        folder = self._storage.work_folder(self._rows, f"{WRITE}=")
        path = f"{folder.path}/{PART}=all"
        partition_keys = []
        if layout.partition_by:
            partition_value = F.expr(
                f"concat_ws('', 'p', left(regexp_replace({layout.partition_by}, '[^0-9A-Za-z]', ''), 40))"
            )
            # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
            rows = rows.withColumn(PART, partition_value).hint("rebalance", PART)
            path = folder.path
            partition_keys = [PART]
        missing_required = F.expr(
            " OR ".join(f"{identifier(column)} IS NULL" for column in layout.required)
            or "false"
        )
        rows = rows.observe(
            observation,
            F.count("*").alias("all"),
            F.count_if(missing_required).alias("bad"),
        )
        rows.write.partitionBy(*partition_keys).parquet(path)
        counts = observation.get
        if counts["bad"] or not counts["all"]:
            folder.discard()
            if counts["bad"]:
                raise ValueError(
                    f"{self.name} refuses {counts['bad']} rows without {' or '.join(layout.required)}"
                )
            return [], 0
        self._own_writes.append(folder)
        folders = self._storage.find(self._rows, f"{folder.name}/{PART}=*")
        if layout.indexed:
            index_df = self._scan(self._rows, folders, layout.schema).selectExpr(
                *layout.indexed, _FOLDER
            )
            index_df.write.parquet(f"{self._keys}/{folder.name}")
        return folders, counts["all"]

    def _change(self, **changes) -> None:
        self._publish(replace(self.version, number=self._next_number, **changes))

    def _publish(self, version: Version) -> None:
        try:
            self._storage.write_new(
                f"{self._versions}/{_version_file_name(version.number)}",
                json.dumps(asdict(version)),
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.name} was changed by another job; run this one again"
            ) from error
        self._adopt(version)

    def _adopt(self, version: Version) -> None:
        names = (
            self.catalog_name,
            f"{identifier(self.warehouse.database)}.{identifier(f'{self.name}_folders')}",
        )
        same_schema = (
            self._version and self._version.layout.schema == version.layout.schema
        )
        registered = (
            self.folders
            if same_schema
            else register_table(self._spark, *names, version.layout.schema, self._rows)
        )
        show_folders(self._spark, *names, registered, version.folders)
        self._version = version


def _limit_broadcasts(spark: SparkSession, wide_rows: int) -> AbstractContextManager:
    """Allow automatic broadcasts only from AQE's runtime shuffle statistics when ``wide_rows`` is large.

    Spark can underestimate the size of a few columns of a wide table by a factor of 30.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    adaptive_only_conf = {
        static_key: "-1",
        adaptive_key: spark.conf.get(adaptive_key, None) or spark.conf.get(static_key),
    }
    return session_settings(
        spark, adaptive_only_conf if wide_rows > MAX_BROADCAST_KEYS else {}
    )


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _align_to_layout(rows: DataFrame, layout: TableLayout) -> DataFrame:
    extra_columns = [column for column in rows.columns if column not in layout.columns]
    if extra_columns:
        raise ValueError(
            f"{layout.name} has no column for {', '.join(extra_columns)}; migrate it first"
        )
    return align_to_schema(rows, layout.schema)

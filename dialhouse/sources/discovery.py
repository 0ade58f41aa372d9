"""Partition discovery that keeps a catalog table in sync with a growing partitioned Parquet folder."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from dialhouse.quoting import identifier, literal
from dialhouse.sources.folders import (
    SchemaConflictError,
    combined_schema,
    partition_glob,
    get_table_location,
    with_string_partition_keys,
)
from dialhouse.sources.windows import DAY_KEYS
from dialhouse.storage import Storage, escape_glob

log = logging.getLogger(__name__)

_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class DiscoveryResult:
    """Result of one discovery run. Each partition is a tuple of its partition key values."""

    added: list[tuple[str, ...]]
    vanished: list[tuple[str, ...]]
    schema_changes: list[str]


def discover_partitions(
    spark: SparkSession, folder: str, table: str, keys: Sequence[str] = DAY_KEYS
) -> DiscoveryResult:
    """Register the folder's new partitions with ``table``, creating the table once a data file exists.

    The first run sets the table schema by merging the schemas of all existing files. Later runs only
    read files in new partitions. Schema drift and missing partitions are logged but never applied,
    so a bad delivery cannot alter a table that loads depend on.
    Non-partition folders, such as ``temporary``, are ignored at every level.
    """
    storage = Storage(spark, folder)
    folder, quoted_table = storage.qualified(folder), ".".join(
        map(identifier, table.split("."))
    )
    table_exists = spark.catalog.tableExists(quoted_table)
    if table_exists and get_table_location(spark, quoted_table) != folder:
        raise ValueError(f"{table} is not a table over {folder}")
    discovered = {
        _parse_partition_values(path): path
        for path in storage.find(folder, partition_glob(keys))
    }
    registered = set(
        map(
            _parse_partition_values,
            registered_partitions(spark, quoted_table) if table_exists else [],
        )
    )
    added = sorted(discovered.keys() - registered)
    missing = sorted(registered - discovered.keys())
    new_folders = [
        escape_glob(f"{folder}/{discovered[partition]}") for partition in added
    ]

    changes = []
    if table_exists:
        changes = _schema_changes(
            spark, spark.table(quoted_table).drop(*keys).schema, new_folders
        )
    elif schema := combined_schema(spark, new_folders):
        spark.sql(
            f"CREATE TABLE {quoted_table} ({with_string_partition_keys(schema, keys).toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(keys)}) LOCATION {literal(folder)}"
        )
    else:
        return DiscoveryResult([], [], [])
    alter_partitions(
        spark, quoted_table, added=[discovered[partition] for partition in added]
    )
    spark.catalog.refreshTable(quoted_table)

    log.info("%s: %d new partitions", table, len(added))
    for change in changes:
        log.warning("%s keeps its columns, although %s", table, change)
    for partition in missing:
        log.warning(
            "%s keeps partition %s, although its folder is gone",
            table,
            "/".join(partition),
        )
    return DiscoveryResult(added, missing, changes)


def registered_partitions(spark: SparkSession, table: str) -> list[str]:
    """List a table's partitions as Hive-style paths: ``key=value/key=value``."""
    return [
        partition for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]


def alter_partitions(
    spark: SparkSession,
    table: str,
    *,
    added: Collection[str] = (),
    dropped: Collection[str] = (),
) -> None:
    """Add and drop partitions in an external table's metadata without modifying data files."""

    def format_partition_spec(partition: str) -> str:
        segments = (segment.partition("=") for segment in partition.split("/"))
        return (
            "PARTITION ("
            + ", ".join(
                f"{key} = {literal(unquote(value))}" for key, _, value in segments
            )
            + ")"
        )

    for action, separator, partitions in (
        ("ADD IF NOT EXISTS", " ", added),
        ("DROP IF EXISTS", ", ", dropped),
    ):
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            spark.sql(
                f"ALTER TABLE {table} {action} {separator.join(map(format_partition_spec, batch))}"
            )


def _parse_partition_values(partition_path: str) -> tuple[str, ...]:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in partition_path.split("/")
    )


def _schema_changes(
    spark: SparkSession, table_schema: StructType, folders: Sequence[str]
) -> list[str]:
    try:
        file_schema = combined_schema(spark, folders)
    except SchemaConflictError:
        return ["the new files disagree with each other about a column's type"]
    if file_schema is None:
        return []
    old, new = (
        {f.name.lower(): f.dataType.simpleString() for f in schema}
        for schema in (table_schema, file_schema)
    )
    return [
        f"column {column} is {new.get(column, 'absent')} in the new files and {old.get(column, 'absent')} in the table"
        for column in old | new
        if old.get(column) != new.get(column)
    ]

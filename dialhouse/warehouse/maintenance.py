"""One-off and periodic table maintenance jobs. All of them are idempotent."""

import logging
import posixpath
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds.contact_columns import JSON_COLUMNS, LEVEL_COLUMNS
from dialhouse.feeds.contacts import (
    HANDLING_COLUMNS,
    ID,
    LOADED,
    UPDATED,
    with_hierarchy_levels,
)
from dialhouse.functions.text import cleaned
from dialhouse.operators.ranking import (
    content_tiebreaker,
    count_non_null,
    keep_max_per_key,
)
from dialhouse.operators.schema import text_columns
from dialhouse.session import session_settings
from dialhouse.validation.catalog import schema_differences
from dialhouse.warehouse.setup import catalog_columns
from dialhouse.warehouse.table import Table

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 << 20
# By default, AQE prioritizes parallelism over the target partition size, which produces small files.
_COMPACTION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
}


def add_hierarchy_columns(target: Table) -> int:
    """Add the five level columns to a contact table and its staging table, and backfill the target from its JSON.

    Returns the number of rows backfilled.
    """
    for table in (target, target.staging):
        table.add_columns(dict.fromkeys(LEVEL_COLUMNS.values(), "string"))
    schema_diff = schema_differences(
        catalog_columns(target, target.staging), [target.name]
    ).first()
    if schema_diff:
        raise ValueError(
            f"{target.name} and its staging table differ after the change: {schema_diff.asDict()}"
        )
    backfilled_count = target.replace(with_hierarchy_levels(target.read()))
    log.info(
        "%s: filled the hierarchy columns of %d rows", target.name, backfilled_count
    )
    return backfilled_count


def repaired_contacts(df: DataFrame) -> DataFrame:
    """Clean a flat contact table's text columns and deduplicate to each contact's latest, most complete row."""
    cleaned_df = df.withColumns(
        {name: cleaned(name) for name in text_columns(df, except_for=JSON_COLUMNS)}
    )
    ranking = [
        UPDATED,
        count_non_null(HANDLING_COLUMNS),
        "source_file",
        LOADED,
        *HANDLING_COLUMNS,
    ]
    return keep_max_per_key(
        cleaned_df.filter(F.isnotnull(ID)),
        [ID],
        [*ranking, content_tiebreaker(cleaned_df)],
    )


def repair_contacts(target: Table) -> int:
    """Convert a contact table's blank strings to nulls and deduplicate its contacts.

    Returns the number of rows removed.
    """
    target_df = target.read()
    removed_count = target_df.count() - target.replace(repaired_contacts(target_df))
    log.info("%s: removed %d repeated or unidentified rows", target.name, removed_count)
    return removed_count


def compact(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> int:
    """Compact the small files produced by frequent loads, and return the number of files compacted."""
    small_by_partition = defaultdict(dict)
    for folder in table.folders:
        file_count, total_bytes = table.usage(folder)
        if total_bytes < file_count * small_bytes:
            small_by_partition[posixpath.basename(folder)][folder] = file_count
    fragmented_partitions = (
        folders for folders in small_by_partition.values() if sum(folders.values()) > 1
    )
    folders_to_compact = {
        folder: file_count
        for folders in fragmented_partitions
        for folder, file_count in folders.items()
    }
    if folders_to_compact:
        with session_settings(table.warehouse.spark, _COMPACTION_SETTINGS):
            table.exchange(
                folders_to_compact, table.read(folders_to_compact).hint("rebalance")
            )
        log.info(
            "%s: combined %d small files", table.name, sum(folders_to_compact.values())
        )
    return sum(folders_to_compact.values())

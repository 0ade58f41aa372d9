"""Running volume and data quality metrics for each hourly partition of the contact feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialhouse.feeds import contacts
from dialhouse.sources.folders import FeedFolder
from dialhouse.sources.new_files import process_batches
from dialhouse.sources.windows import HOUR_KEYS
from dialhouse.warehouse.layout import TableLayout
from dialhouse.warehouse.table import Table, Warehouse

HOURLY_METRICS = TableLayout(
    "contact_hourly_metrics",
    {
        **dict.fromkeys(HOUR_KEYS, "string"),
        **dict.fromkeys(
            ("row_count", "missing_id_count", "missing_time_count"), "bigint"
        ),
        "latest_update": "timestamp_ltz",
    },
)

# Use few partitions: the state is one small row per hour at any volume, and each partition writes files every batch.
_STATE_PARTITIONS = {"spark.sql.shuffle.partitions": "4"}


def hourly_metrics(df: DataFrame) -> DataFrame:
    """Compute per arrival hour the row count, missing IDs, missing or invalid update times, and latest update."""
    parsed_df = df.withColumns(
        {"_id": contacts.business_id(df), "_updated": contacts.get_update_timestamp(df)}
    )
    return parsed_df.groupBy(*HOUR_KEYS).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("_id")).alias("missing_id_count"),
        F.count_if(F.isnull("_updated")).alias("missing_time_count"),
        F.max("_updated").alias("latest_update"),
    )


def stream_hourly_metrics(
    source: FeedFolder,
    warehouse: Warehouse,
    *,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> Table:
    """Maintain ``hourly_metrics`` over all files received so far in a warehouse table, and return the table.

    The counts are streaming state, checkpointed with the list of processed files, so a restart never
    double-counts rows. There is no watermark, so late rows are always included.
    """
    table = warehouse.table(HOURLY_METRICS.name)
    if not table.exists:
        table.create(HOURLY_METRICS)
    stream_df = source.stream(files_per_batch=files_per_batch, retry_every=every)
    if stream_df is not None:
        process_batches(
            hourly_metrics(stream_df),
            table.progress_folder(source.path),
            lambda metrics_df, _: table.replace(metrics_df),
            every=every,
            output_mode="complete",
            settings=_STATE_PARTITIONS,
        )
    return table

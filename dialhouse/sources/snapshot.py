"""Readers for snapshots: folders with one ``<table>.parquet`` for each feed and warehouse table.

The functions in the ``queries`` modules run jobs against a snapshot and treat it as read-only: a job that
modifies a table works on a temporary copy.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Fixed run time that makes snapshot jobs reproducible. Checks on recent rows accept an override.
SNAPSHOT_TIME = datetime(2026, 9, 1, 22, 30, tzinfo=UTC)


def read_table(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot_dir}/{table_name}.parquet")


def read_tables(
    spark: SparkSession, snapshot_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, snapshot_dir, name) for name in table_names]

"""Spark session configuration and scratch storage shared by all executors."""

import re
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SCRATCH_SETTING = "spark.checkpoint.dir"

# None of these settings affect results. Startup settings cannot be changed on a running session.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark can underestimate the size of a narrow projection of a wide table by 30x, so only the
    # smallest join sides are broadcast on estimates. AQE decides the rest from runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Wide rows produce large generated methods, and the JVM does not JIT-compile methods over 8000 bytes.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a few dozen folders on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# For steps that process full records, in any session. Whole-stage codegen applies to up to 100 fields by default,
# but near that limit the generated method is much slower than running the operators separately.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "50"}


def build_session(
    app_name: str = "dialhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create a new one.

    The master and resources come from spark-submit or ``settings``, both of which override the SQL defaults.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def split_settings(spark: SparkSession, max_bytes: int) -> dict[str, str]:
    """Return settings that cap the input split size at ``max_bytes``, keeping any lower session limit.

    Parquet row groups are never split. The file open cost is capped in proportion to the limit.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.files.openCostInBytes": max_bytes // 32,
    }
    return {
        name: str(min(limit, _parse_byte_size(spark.conf.get(name))))
        for name, limit in limits.items()
    }


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory (``spark.checkpoint.dir``).

    The directory is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dialhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/dialhouse-{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives downstream joins accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = folder or scratch_folder(spark, "rows")
    df.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

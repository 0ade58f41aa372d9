"""Audits of the raw files and lines in the landing folders.

Each audit takes the output of ``LandingFolder.read`` with an added ``feed`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.functions.json_text import is_json_object, json_member_types
from dialhouse.functions.paths import is_dated, is_side_file, extract_date_partitions
from dialhouse.functions.text import repaired_utf8
from dialhouse.functions.times import local_time
from dialhouse.sources.landing import CORRUPT_KINDS, LOOKBACK_DAYS, line_kind
from dialhouse.sources.windows import DAY_KEYS, partition_day
from dialhouse.storage import Storage, escape_glob


def stage_metrics(lines: DataFrame) -> DataFrame:
    """Return one row with a feed's excluded, blank, corrupt, undated and written line counts."""
    category = F.when(is_side_file("source_file"), "excluded").otherwise(
        line_kind(is_json_object("line_text"))
    )
    kind, has_date = F.col("kind"), F.col("dated")
    return lines.withColumns({"kind": category, "dated": is_dated("source_file")}).agg(
        F.count("*").alias("total_lines"),
        F.count_if(kind == "excluded").alias("excluded_lines"),
        F.count_if(kind == "blank").alias("blank_lines"),
        F.count_if(kind.isin(*CORRUPT_KINDS)).alias("corrupt_lines"),
        F.count_if(kind == "record").alias("raw_records"),
        F.count_if((kind == "record") & ~has_date).alias("undated_records"),
        F.count_if((kind == "record") & has_date).alias("written_records"),
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """List each file with the partition parsed from its path and whether preprocessing accepts it."""
    return (
        lines.groupBy("feed", "source_file")
        .agg(F.count("*").alias("line_count"))
        .withColumns(
            {"verdict": _classify_file(), **extract_date_partitions("source_file")}
        )
        .select("feed", "source_file", "verdict", *DAY_KEYS, "line_count")
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return unparseable lines with their file, line number and failure reason, so they can be redelivered."""
    return (
        lines.filter(~is_side_file("source_file"))
        .withColumn("reason", line_kind(is_json_object("line_text")))
        .filter(F.col("reason").isin(*CORRUPT_KINDS))
        .select("feed", "source_file", "line_no", "reason", "line_text", "line_bytes")
    )


def quarantine_corrupt_lines(lines: DataFrame, path: str) -> DataFrame:
    """Append corrupt lines not yet quarantined to the Parquet dataset at ``path`` and return its full contents."""
    spark = lines.sparkSession
    corrupt = corrupt_lines(lines)
    reader = spark.read.schema(corrupt.schema)
    if Storage(spark, path).exists(path):
        join_condition = [
            F.equal_null(f"new.{key}", f"old.{key}")
            for key in ("feed", "source_file", "line_no")
        ]
        corrupt = corrupt.alias("new").join(
            reader.parquet(escape_glob(path)).alias("old"), join_condition, "left_anti"
        )
    corrupt.hint("rebalance").write.mode("append").parquet(path)
    return reader.parquet(escape_glob(path))


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Return invalid UTF-8 lines with each bad byte replaced by ``?``, along with the replacement count."""

    def count_question_marks(text: Column | str) -> Column:
        return F.regexp_count(text, F.lit("[?]")).cast("bigint")

    replaced_count = count_question_marks("repaired_text") - count_question_marks(
        F.decode("line_bytes", "ISO-8859-1")
    )
    return (
        lines.filter(F.isnotnull("line_bytes") & ~is_side_file("source_file"))
        .withColumn("repaired_text", repaired_utf8("line_bytes"))
        .select(
            "feed",
            "source_file",
            "line_no",
            "repaired_text",
            replaced_count.alias("replaced_bytes"),
        )
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Return the record count and first and last day seen for each top-level field and JSON type.

    Counts are pre-aggregated by day because min and max on strings require a sort-based aggregation,
    while a count does not.
    """
    accepted = lines.filter(_classify_file() == "accepted").withColumns(
        extract_date_partitions("source_file")
    )
    return (
        accepted.select("feed", *DAY_KEYS, F.inline(json_member_types("line_text")))
        .groupBy("feed", "field_name", "json_type", *DAY_KEYS)
        .count()
        .groupBy("feed", "field_name", "json_type")
        .agg(
            F.sum("count").alias("record_count"),
            F.min(partition_day()).alias("first_day"),
            F.max(partition_day()).alias("last_day"),
        )
    )


def missed_files(lines: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """List eligible files that scheduled runs miss, with the reason. Only a full folder scan picks them up."""
    day_prefix = F.concat_ws("/", "feed", *DAY_KEYS, F.lit(""))
    reason = (
        F.when(F.isnull("days_late"), "impossible_date")
        .when(~F.startswith("source_file", day_prefix), "outside_day_folder")
        .when(F.col("days_late") > lookback_days, "late")
    )
    return (
        lines.filter(_classify_file() == "accepted")
        .groupBy("feed", "source_file")
        .agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("line_count"))
        .withColumns(extract_date_partitions("source_file"))
        .withColumn(
            "days_late",
            F.datediff(
                F.to_date(local_time("landed_at")), partition_day().try_cast("date")
            ),
        )
        .select(
            "feed",
            "source_file",
            reason.alias("reason"),
            "landed_at",
            "days_late",
            "line_count",
        )
        .filter(F.isnotnull("reason"))
    )


def _classify_file() -> Column:
    path = F.col("source_file")
    return (
        F.when(is_side_file(path), "excluded")
        .when(is_dated(path), "accepted")
        .otherwise("undated")
    )

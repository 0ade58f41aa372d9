"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RUN_TIME = datetime(2026, 9, 1, 22, 30, tzinfo=UTC)
RUN_DAY = "2026-09-01"

DAY_PARTITION_SCHEMA = "year string, month string, day string"
CONTACT_RECORD_SCHEMA = (
    "row_id bigint, contactid string, lastupdatetimestamp string, initiationtimestamp string, channel string,"
    " previouscontactid string, relatedcontactid string, attributes string,"
    " agent struct<ARN string, Username string, AgentInteractionDuration bigint>,"
    " queue struct<ARN string, Name string, Duration bigint, EnqueueTimestamp string, DequeueTimestamp string>,"
    f" customerendpoint struct<Address string>, source_file string, {DAY_PARTITION_SCHEMA}, hour string"
)
EVALUATION_RECORD_SCHEMA = f"row_id bigint, evaluationid string, metadata string, sections string, questions string, source_file string, {DAY_PARTITION_SCHEMA}"
ANALYSIS_RECORD_SCHEMA = f"customermetadata string, version string, categories string, transcript string, {DAY_PARTITION_SCHEMA}"


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict row are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting only ``columns``."""
    collected = _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return _arrow_to_tuples(connection.sql(sql).to_arrow_table())


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def apply_column_function(
    spark: SparkSession, function, inputs: Iterable, sql_type: str = "string"
) -> dict:
    """Apply a column function to each input and return a mapping of input to result."""
    input_df = make_df(spark, f"value {sql_type}", [(value,) for value in inputs])
    return dict(_arrow_to_tuples(input_df.select("value", function("value")).toArrow()))


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def open_snapshot(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for file in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def find_unmatched_rows(
    actual: Iterable[tuple], expected: Iterable[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Return the unmatched rows of ``actual`` and ``expected`` as ``(extra, missing)``.

    Doubles are compared with a tolerance and all other values exactly: summation order affects the last
    digits, and a sum that should be zero may come out slightly nonzero.
    """

    def match_key(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    def is_close(left, right) -> bool:
        return (
            left == right
            or repr(left) == repr(right)
            or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
        )

    expected_by_key, extra = defaultdict(list), []
    for row in expected:
        expected_by_key[match_key(row)].append(row)
    for row in actual:
        candidates = expected_by_key[match_key(row)]
        match_index = next(
            (
                i
                for i, candidate in enumerate(candidates)
                if all(map(is_close, row, candidate))
            ),
            None,
        )
        if match_index is None:
            extra.append(row)
        else:
            del candidates[match_index]
    return extra, [row for candidates in expected_by_key.values() for row in candidates]


def assert_matches_sql(
    df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    normalize=lambda x: x,
) -> None:
    """Assert that the DataFrame and the DuckDB query have the same columns and rows, including duplicates."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    extra, missing = find_unmatched_rows(
        *(
            [tuple(map(normalize, row)) for row in _arrow_to_tuples(table)]
            for table in (actual, expected)
        )
    )
    assert {"extra": extra[:3], "missing": missing[:3]} == {"extra": [], "missing": []}


def partition(date_str: str) -> dict[str, str]:
    """Parse ``2026-09-01`` or ``2026-09-01-22`` into partition column values."""
    return dict(zip(("year", "month", "day", "hour"), date_str.split("-")))


def make_contact(
    contact_id: str | None, hour: int | None = None, queue: str | None = None, **fields
) -> dict:
    """Build a contact record last updated at ``hour`` (UTC) on ``RUN_DAY``."""
    return {
        "contactid": contact_id,
        "lastupdatetimestamp": None if hour is None else f"2026-09-01T{hour:02}:00:00Z",
        "queue": {"Name": queue},
        "source_file": "delivery",
        **partition(fields.pop("arrived", f"{RUN_DAY}-22")),
        **fields,
    }


def local_time_at(hour: int) -> datetime:
    """Convert ``hour`` (UTC) on ``RUN_DAY`` to a naive local datetime."""
    return datetime(2026, 9, 1, hour + 2)


def evaluation(
    evaluation_id: str | None,
    hour: int | None = None,
    score=None,
    day: str = RUN_DAY,
    **fields,
) -> dict:
    """Build an evaluation record submitted at ``hour`` (UTC) and delivered on ``day``."""
    submitted_at = None if hour is None else f"2026-08-20T{hour:02}:00:00Z"
    metadata = {
        "evaluationSubmitTimestamp": submitted_at,
        "score": {"percentage": score},
        **fields.pop("metadata", {}),
    }
    source_fields = {"source_file": "delivery", **partition(day)}
    return {
        "evaluationid": evaluation_id,
        "metadata": json.dumps(metadata),
        **source_fields,
        **fields,
    }


def make_analysis(
    contact_id: str | None,
    version: str = "1",
    day: str = RUN_DAY,
    uri: str | None = None,
    **fields,
) -> dict:
    customer_metadata = json.dumps({"ContactId": contact_id, "InputS3Uri": uri})
    return {
        "customermetadata": customer_metadata,
        "version": version,
        **partition(day),
        **fields,
    }


def _with_row_ids(records: Iterable[dict]) -> list[dict]:
    return [{"row_id": row_id, **record} for row_id, record in enumerate(records)]


def contact_records(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, CONTACT_RECORD_SCHEMA, _with_row_ids(records))


def evaluation_records(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, EVALUATION_RECORD_SCHEMA, _with_row_ids(records))


def analysis_records(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, ANALYSIS_RECORD_SCHEMA, records)


def write_feed(df: DataFrame, feed_dir: Path) -> None:
    """Append records to a Parquet dataset, partitioned by whichever date partition columns are present."""
    partition_cols = [
        column for column in ("year", "month", "day", "hour") if column in df.columns
    ]
    pq.write_to_dataset(df.toArrow(), feed_dir, partition_cols=partition_cols)


def write_landing_file(
    landing_dir: Path, name: str, *lines: dict | str | bytes
) -> None:
    """Write a JSON Lines file to a landing directory."""
    serialized = (
        json.dumps(line) if isinstance(line, dict) else line for line in lines
    )
    (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / name).write_bytes(
        b"".join(
            (text.encode() if isinstance(text, str) else text) + b"\n"
            for text in serialized
        )
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def stop(*_) -> None:
    raise SimulatedCrash

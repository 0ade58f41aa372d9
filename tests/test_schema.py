from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from dialhouse.operators.fields import Field
from dialhouse.operators.schema import align_to_schema, lowercase_columns
from tests.helpers import make_df, rows


def test_lowercases_column_names_and_rejects_collisions(spark):
    assert lowercase_columns(make_df(spark, "`A.b` int, Cd int", [])).columns == [
        "a.b",
        "cd",
    ]
    with pytest.raises(ValueError, match="differ only in case: id"):
        lowercase_columns(spark.sql("SELECT 1 AS Id, 2 AS ID"))


def test_columns_are_aligned_by_name(spark):
    schema = StructType.fromDDL("a bigint, b string, c double")
    aligned_df = align_to_schema(
        make_df(spark, "b string, extra int, a int", [("x", 0, 1)]), schema
    )
    assert aligned_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "double")]
    assert rows(aligned_df) == [(1, "x", None)]


def test_field_lookup_is_case_insensitive_and_returns_null_if_missing(spark):
    df = spark.sql(
        "SELECT named_struct('ARN', 'a', 'odd.name', 1) AS QUEUE, 'plain' AS campaign"
    )
    row = Field.row(df)
    fields = [
        row.at("Queue.Arn"),
        row.child("queue").child("odd.name"),
        row.at("Queue.Name"),
        row.at("Campaign.Id"),
    ]
    assert rows(df, *(field.as_text() for field in fields)) == [("a", "1", None, None)]


@pytest.mark.parametrize(
    ("value", "sql_type", "expected"),
    [
        ("'1.9'", "bigint", 1),
        ("-1.9D", "bigint", -1),
        ("1e30D", "bigint", None),
        ("4", "double", 4.0),
        ("1", "boolean", True),
        ("array(1)", "bigint", None),
        ("map('k', 1)", "string", '{"k":1}'),
        ("parse_json('{\"k\": 1}')", "string", '{"k":1}'),
        (
            "TIMESTAMP_NTZ '2026-08-12 10:00:00'",
            "timestamp_ltz",
            datetime(2026, 8, 12, 10, tzinfo=UTC),
        ),
    ],
)
def test_field_is_cast_from_any_source_type(spark, value, sql_type, expected):
    df = spark.sql(f"SELECT {value} AS value")
    assert rows(df, Field.row(df).child("value").as_type(sql_type)) == [(expected,)]

import hashlib

from dialhouse.operators.ranking import (
    content_tiebreaker,
    count_non_null,
    keep_max_per_key,
    row_hash,
)
from tests.helpers import final_plan, make_df, rows


def test_keeps_top_row_per_key_with_nulls_ranked_lowest(spark):
    duplicate_rows = [("a", 1, 9, "older"), ("a", 2, None, "bare"), ("a", 2, 1, "best")]
    unique_rows = [("b", None, None, "only"), (None, 1, 1, "x")]
    df = make_df(
        spark,
        "id string, first int, second int, note string",
        duplicate_rows + unique_rows,
    )
    deduplicated_df = keep_max_per_key(df, ["id"], ["first", "second"])
    assert rows(deduplicated_df, "id", "note") == [
        (None, "x"),
        ("a", "best"),
        ("b", "only"),
    ]


def test_skewed_keys_are_partially_reduced_before_shuffle(spark):
    plan = final_plan(
        keep_max_per_key(
            spark.range(1000).selectExpr("id % 3 AS key", "id"), ["key"], ["id"]
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_content_tiebreaker_is_independent_of_row_order(spark):
    tied_rows = [("a", [("k", str(n))]) for n in range(20)]
    dfs = (
        make_df(spark, "id string, tags map<string, string>", data)
        for data in (tied_rows, tied_rows[::-1])
    )
    forward_result, reversed_result = (
        rows(keep_max_per_key(df, ["id"], [content_tiebreaker(df)])) for df in dfs
    )
    assert forward_result == reversed_result


def test_non_null_count_and_row_hash(spark):
    df = make_df(spark, "a string, b string, c string", [('é"\n', None, "")])
    digest = hashlib.sha256('{"a":"é\\"\\n","c":""}'.encode()).hexdigest()
    assert rows(df, count_non_null(df.columns), row_hash(df.columns)) == [(2, digest)]

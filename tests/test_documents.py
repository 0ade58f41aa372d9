"""Tests for target schema mapping and deduplication of evaluations and conversation analyses."""

import logging
from datetime import UTC, datetime

import pytest

from dialhouse.feeds import analytics, evaluations
from dialhouse.feeds.evaluations import SCORE
from dialhouse.sources.snapshot import read_tables
from tests.helpers import (
    RUN_TIME,
    make_analysis,
    analysis_records,
    evaluation,
    evaluation_records,
    make_df,
    final_plan,
    collect_single_row,
    rows,
)


def test_parses_scalar_and_wrapped_scores(spark):
    valid_scores = [
        86.5,
        "40",
        {"int": 40},
        {"int": 1, "double": 2.5},
        {"double": "n/a", "decimal": "3.5"},
    ]
    records = evaluation_records(
        spark,
        *(
            evaluation("e", score=score)
            for score in (*valid_scores, {"x": 1}, "?", None)
        ),
    )
    actual = rows(evaluations.target_form(records, [SCORE], carry=["row_id"]))
    assert [score for _, score in actual] == [
        86.5,
        40.0,
        40.0,
        2.5,
        3.5,
        None,
        None,
        None,
    ]


def test_casts_metadata_fields_and_preserves_strings(spark):
    metadata = {
        "agentId": " padded ",
        "evaluationDefinitionVersion": "2.9",
        "autoEvaluated": "Y",
        "resubmitted": False,
        "evaluationStartTimestamp": "2026-08-20",
        "Creator": "wrong case",
    }
    records = evaluation_records(
        spark, evaluation(" e ", 9, metadata=metadata, sections="  ")
    )
    row = collect_single_row(evaluations.target_form(records, run_time=RUN_TIME))
    expected = {
        "evaluation_id": "e",
        "agent_id": " padded ",
        "evaluation_definition_version": 2,
        "auto_evaluated": True,
        "resubmitted": False,
        "evaluation_start_timestamp": None,
        "evaluation_submit_timestamp": datetime(2026, 8, 20, 9, tzinfo=UTC),
        "creator": None,
        "sections": None,
        "processed_at": RUN_TIME,
    }
    assert {name: row[name] for name in expected} == expected


def test_accepts_struct_metadata(spark):
    percentage = (
        "named_struct('percentage', named_struct('int', 40, 'double', double(NULL)))"
    )
    metadata = f"named_struct('contactId', 'c', 'score', {percentage})"
    records = spark.sql(f"SELECT 'e' AS EvaluationId, {metadata} AS Metadata")
    assert rows(evaluations.current(records, "contact_id", SCORE)) == [("e", "c", 40.0)]
    analyses = spark.sql(
        "SELECT named_struct('ContactId', ' c ', 'InputS3Uri', ' u ') AS CustomerMetadata"
    )
    assert rows(analytics.target_form(analyses), "contact_id", "source_file") == [
        ("c", " u ")
    ]


def test_accepts_struct_fields_lowercased_by_catalog(spark):
    records = spark.sql(
        "SELECT 'e' AS evaluationid, named_struct('contactid', 'c', 'autoevaluated', true) AS metadata"
    )
    assert rows(evaluations.current(records, "contact_id", "auto_evaluated")) == [
        ("e", "c", True)
    ]
    analyses = spark.sql(
        "SELECT named_struct('contactid', 'c', 'inputs3uri', 'u') AS customermetadata"
    )
    assert rows(analytics.target_form(analyses), "contact_id", "source_file") == [
        ("c", "u")
    ]
    assert rows(analyses, analytics.business_id(analyses)) == [("c",)]


@pytest.mark.parametrize(
    ("feed", "odd_column"), [(evaluations, "questions"), (analytics, "transcript")]
)
def test_missing_and_mistyped_columns_become_typed_nulls_with_warning(
    spark, caplog, feed, odd_column
):
    with caplog.at_level(logging.WARNING):
        df = feed.target_form(spark.sql(f"SELECT 1 AS {odd_column}"), run_time=RUN_TIME)
    assert [(field.name, field.dataType) for field in df.schema] == [
        (f.name, f.dataType) for f in feed.TARGET.schema
    ]
    assert set(collect_single_row(df).values()) == {None, RUN_TIME}
    assert "metadata; the columns taken from it are null" in caplog.text
    assert f"column {odd_column} is int" in caplog.text


def test_latest_revision_can_differ_from_last_delivered(spark):
    records = evaluation_records(
        spark,
        evaluation("e", 10, 1, day="2026-08-30"),
        evaluation("e", 9, 2, day="2026-08-31"),
        evaluation("e", None, 3, day="2026-08-31"),
        evaluation("", 11, 4),
    )
    assert rows(evaluations.current(records, SCORE)) == [("e", 1.0)]
    assert rows(evaluations.last_delivered(records), SCORE) == [(2.0,)]


def test_breaks_revision_ties_by_content_without_row_id(spark):
    tied = [evaluation("e", 10, 1, questions=f"[{number}]") for number in range(9)]
    sources = (
        evaluation_records(spark, *order).drop("row_id") for order in (tied, tied[::-1])
    )
    forward, backward = (
        rows(evaluations.current(source, "questions")) for source in sources
    )
    assert forward == backward


def test_analyses_are_ranked_by_day_then_recording(spark):
    records = analysis_records(
        spark,
        make_analysis("c", "first day", "2026-08-30", "z"),
        make_analysis("c", "current", "2026-08-31", "b"),
        make_analysis(" c", "lesser recording", "2026-08-31", "a"),
        make_analysis("c", "no recording", "2026-08-31"),
        make_analysis(None, "no contact"),
    )
    assert rows(analytics.current(records, "version")) == [("c", "current")]
    assert rows(analytics.first_delivered(records), "version") == [("first day",)]


def test_customer_metadata_is_parsed_once_in_join_plan(spark, snapshot):
    records, target = read_tables(
        spark, snapshot, "analytics_records", "analytics_target"
    )
    joined = analytics.current(records, "version").join(
        target, analytics.ID, "left_semi"
    )
    # The other from_json in the plan parses a single value, and only when it contains an emoji.
    assert final_plan(joined).count("from_json(ArrayType(MapType") == 1


def test_log_sample_excludes_conversation_content(spark):
    # Synthetic chat turn.
    records = analysis_records(
        spark,
        *(
            make_analysis(f"c{n:02}", transcript='[{"Content": "hello"}]')
            for n in range(12)
        ),
    )
    sample = analytics.sample_for_logging(analytics.current(records).drop("channel"))
    assert not {"channel", *analytics.JSON_COLUMNS} & set(sample.columns)
    assert rows(sample, "contact_id") == [(f"c{n:02}",) for n in range(10)]


@pytest.mark.parametrize(
    ("number", "version"), [("1e2", None), ("12345678.5", 12345678)]
)
def test_quoted_and_unquoted_numbers_parse_identically(spark, number, version):
    data = [
        (f'{{"evaluationDefinitionVersion": {value}}}',)
        for value in (number, f'"{number}"')
    ]
    result = evaluations.target_form(
        make_df(spark, "metadata string", data), ["evaluation_definition_version"]
    )
    assert rows(result) == [(version,)] * 2

"""Contact quality reports based on evaluation scores, conversation analytics and audio metrics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.feeds.evaluations import SCORE, SUBMITTED
from dialhouse.functions.json_text import json_objects, json_value, parse_json_strict
from dialhouse.functions.text import cleaned, real_number
from dialhouse.operators.joins import join_skewed
from dialhouse.sources.windows import DAY_KEYS

_QUESTION = "struct<questionRefId: string, answer: struct<value: string>>"
_SECTION = "struct<sectionRefId: string, score: string>"
_TURN = "struct<ParticipantId: string, Sentiment: string>"
_DEVICE_COLUMNS = {
    f"agent_device_{name}": name
    for name in ("operating_system", "platform_name", "platform_version")
}
_SIDES = ("agent", "customer")


def scorecard(contact_records: DataFrame, evaluation_records: DataFrame) -> DataFrame:
    """Return contact and evaluation metrics per agent, including agents present in only one of the two feeds."""
    contact_metrics = (
        contacts.current(contact_records, "agent_arn", "agent_interaction_duration")
        .groupBy(F.substring_index("agent_arn", "/", -1).alias("agent_id"))
        .agg(
            F.count("*").alias("contacts"),
            F.avg("agent_interaction_duration").alias("mean_talk_seconds"),
        )
    )
    scores = (
        evaluations.current(evaluation_records, "agent_id", SCORE, SUBMITTED)
        .groupBy(cleaned("agent_id").alias("agent_id"))
        .agg(
            F.count("*").alias("evaluations"),
            F.avg(SCORE).alias("mean_score"),
            F.max(SUBMITTED).alias("last_submitted"),
        )
    )
    return (
        contact_metrics.join(scores, "agent_id", "full")
        .filter("agent_id <> ''")
        .fillna(0, ["contacts", "evaluations"])
    )


def answer_distribution(evaluation_records: DataFrame) -> DataFrame:
    """Compute the count and share of each answer per evaluation form and question."""
    question_keys = ["form_id", "question_id"]
    counts = (
        _explode_form_items(evaluation_records, "questions", _QUESTION)
        .withColumns(
            {
                "question_id": cleaned("item.questionRefId"),
                "answer_value": cleaned("item.answer.value"),
            }
        )
        .groupBy(*question_keys, "answer_value")
        .agg(F.count("*").alias("answer_count"))
    )
    # Join to avoid skewed window partitions: a free-text question has roughly one distinct answer per evaluation.
    totals = counts.groupBy(*question_keys).agg(F.sum("answer_count").alias("answers"))
    join_condition = [
        F.equal_null(f"counts.{key}", f"totals.{key}") for key in question_keys
    ]
    return join_skewed(
        counts.alias("counts"), totals.alias("totals"), join_condition, "left"
    ).select(
        "counts.*", (F.col("answer_count") / F.col("answers")).alias("answer_share")
    )


def section_scores(evaluation_records: DataFrame) -> DataFrame:
    """Aggregate scores per evaluation form and section to show where agents lose points."""
    return (
        evaluations.with_score(
            _explode_form_items(evaluation_records, "sections", _SECTION), "item.score"
        )
        .groupBy("form_id", cleaned("item.sectionRefId").alias("section_id"))
        .agg(
            F.count("*").alias("section_count"),
            F.count(SCORE).alias("scored_count"),
            F.avg(SCORE).alias("mean_score"),
            F.min(SCORE).alias("least_score"),
            F.max(SCORE).alias("greatest_score"),
        )
    )


def daily_category_metrics(analytics_records: DataFrame) -> DataFrame:
    """Compute the conversation count and mean customer sentiment per delivery date and matched category."""
    matched_categories = parse_json_strict(
        json_value("categories", "MatchedCategories"), "array<string>"
    )
    names = _distinct_names(matched_categories).alias("names")
    return (
        analytics.current(
            analytics_records,
            *DAY_KEYS,
            names,
            analytics.customer_sentiment().alias("sentiment"),
        )
        .withColumn("category", F.explode("names"))
        .groupBy(*DAY_KEYS, "category")
        .agg(
            F.count("*").alias("conversations"),
            F.avg(real_number("sentiment")).alias("mean_customer_sentiment"),
        )
    )


def sentiment_by_queue(
    analytics_records: DataFrame, contact_records: DataFrame
) -> DataFrame:
    """Count negative and positive transcript turns per queue and speaker. The output has no transcript text."""
    sentiment = F.col("turn.Sentiment")
    return (
        analytics.current(
            analytics_records, json_objects("transcript", _TURN).alias("turns")
        )
        .join(contacts.current(contact_records, "queue_name"), contacts.ID, "left")
        .select(contacts.ID, "queue_name", F.explode("turns").alias("turn"))
        .filter(F.isnotnull("turn"))
        .groupBy("queue_name", cleaned("turn.ParticipantId").alias("speaker"))
        .agg(
            F.count_distinct(contacts.ID).alias("conversations"),
            F.count("*").alias("turns"),
            F.count_if(sentiment == "NEGATIVE").alias("negative_turns"),
            F.count_if(sentiment == "POSITIVE").alias("positive_turns"),
        )
    )


def audio_by_device(contact_records: DataFrame) -> DataFrame:
    """Compute the contact count and mean audio score per call side, agent device configuration and audio issue.

    A side is *measured* if it has a finite score or an issue. Measured sides without issues get a null issue.
    """

    def build_audio_struct(side: str) -> Column:
        score = F.col(f"quality_{side}_audio_score")
        issues_col = f"quality_{side}_audio_issues"
        return F.struct(
            F.lit(side).alias("side"),
            F.when(F.abs(score) < math.inf, score).alias("score"),
            _distinct_names(F.from_json(issues_col, "array<string>")).alias("issues"),
        )

    audio_columns = [
        f"quality_{side}_audio_{suffix}"
        for side in _SIDES
        for suffix in ("score", "issues")
    ]
    group_keys = ["side", *_DEVICE_COLUMNS.values()]
    issue_metrics = (
        contacts.current(contact_records, *_DEVICE_COLUMNS, *audio_columns)
        .withColumnsRenamed(_DEVICE_COLUMNS)
        .select(
            *_DEVICE_COLUMNS.values(),
            F.inline(F.array(*map(build_audio_struct, _SIDES))),
        )
        .select(
            *group_keys, "score", F.posexplode_outer("issues").alias("place", "issue")
        )
        .filter("score IS NOT NULL OR issue IS NOT NULL")
        .groupBy(*group_keys, "issue")
        .agg(
            F.count("*").alias("contacts"),
            F.avg("score").alias("mean_score"),
            F.expr("count_if(coalesce(place, 0) = 0)").alias("first_mentions"),
        )
    )
    # Each measured side has exactly one row at position 0 or null, so group totals need no second scan of contacts.
    measured_count = F.sum("first_mentions").over(Window.partitionBy(*group_keys))
    return issue_metrics.withColumn("measured_contacts", measured_count).selectExpr(
        *group_keys,
        "issue",
        "contacts",
        "measured_contacts",
        "contacts / measured_contacts AS issue_share",
        "mean_score",
    )


def _distinct_names(names: Column) -> Column:
    return F.array_distinct(F.array_compact(F.transform(names, cleaned)))


def _explode_form_items(
    evaluation_records: DataFrame, column: str, item_schema: str
) -> DataFrame:
    """Explode a JSON array column of the current evaluations into one (``form_id``, ``item``) row per object."""
    return (
        evaluations.current(evaluation_records, "evaluation_definition_id", column)
        .withColumn("form_id", cleaned("evaluation_definition_id"))
        .select("form_id", F.explode(json_objects(column, item_schema)).alias("item"))
        .filter(F.isnotnull("item"))
    )

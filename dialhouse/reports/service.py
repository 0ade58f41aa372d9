"""Service reports per queue, per agent hierarchy group and per contact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialhouse.feeds import analytics, contacts, evaluations
from dialhouse.feeds.contact_columns import LEVEL_COLUMNS
from dialhouse.feeds.contacts import ID
from dialhouse.functions.logic import total
from dialhouse.functions.text import cleaned, real_number
from dialhouse.functions.times import ntz_to_epoch_seconds


def daily_queue_metrics(contact_records: DataFrame) -> DataFrame:
    """Aggregate volume, wait and talk time per queue and local date, counting contacts with no agent as abandoned."""
    columns = (
        "initiation_timestamp",
        "queue_name",
        "queue_duration",
        "agent_arn",
        "agent_interaction_duration",
    )
    return (
        contacts.current(contact_records, *columns)
        .dropna(subset=["queue_name", "initiation_timestamp"])
        .groupBy(F.to_date("initiation_timestamp").alias("local_date"), "queue_name")
        .agg(
            F.count("*").alias("contacts"),
            F.count("agent_arn").alias("answered"),
            F.count_if(F.isnull("agent_arn")).alias("abandoned"),
            F.avg("queue_duration").alias("mean_wait_seconds"),
            F.max("queue_duration").alias("max_wait_seconds"),
            F.avg("agent_interaction_duration").alias("mean_talk_seconds"),
        )
    )


def daily_queue_peaks(contact_records: DataFrame) -> DataFrame:
    """Compute, per queue and local date, how many contacts waited and the peak queue length at any enqueue.

    Queue length is a running sum of enqueue and dequeue events. It is computed within each hour and then
    offset by the total of earlier hours, so even the busiest queue is distributed across many tasks.
    """
    enqueue_col = "queue_enqueue_timestamp"
    dequeue_col = "queue_dequeue_timestamp"
    hour_window = Window.partitionBy("queue_name", "hour").orderBy("time")
    hourly_totals = (
        contacts.current(contact_records, "queue_name", enqueue_col, dequeue_col)
        .filter(f"queue_name IS NOT NULL AND {enqueue_col} < {dequeue_col}")
        .selectExpr(
            "queue_name",
            f"stack(2, {enqueue_col}, 1, {dequeue_col}, -1) AS (time, step)",
        )
        .groupBy("queue_name", "time")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("arrivals"),
        )
        .withColumn("hour", F.floor(ntz_to_epoch_seconds("time") / 3600))
        .withColumn(
            "rise", F.when(F.col("arrivals") > 0, F.sum("change").over(hour_window))
        )
        .groupBy("queue_name", "hour", F.to_date("time").alias("local_date"))
        .agg(
            F.sum("change").alias("change"),
            F.sum("arrivals").alias("arrivals"),
            F.max("rise").alias("rise"),
        )
    )
    length_at_hour_start = F.sum("change").over(
        Window.partitionBy("queue_name").orderBy("hour")
    ) - F.col("change")
    return (
        hourly_totals.withColumn("line", length_at_hour_start + F.col("rise"))
        .groupBy("local_date", "queue_name")
        .agg(
            F.sum("arrivals").alias("waiting_contacts"),
            F.max("line").alias("longest_line"),
        )
        .filter("waiting_contacts > 0")
    )


def hierarchy_totals(contact_records: DataFrame) -> DataFrame:
    """Roll up contact counts, agent counts and talk time for each group at every ``depth`` of the agent hierarchy.

    Contacts are pre-aggregated per agent, so only those totals are exploded across the five depths.
    """
    agent_totals = (
        contacts.current(
            contact_records,
            "agent_arn",
            "agent_interaction_duration",
            *LEVEL_COLUMNS.values(),
        )
        .filter(F.isnotnull("agent_arn"))
        .groupBy("agent_arn", *LEVEL_COLUMNS.values())
        .agg(
            F.count("*").alias("contacts"),
            F.sum("agent_interaction_duration").alias("talk_seconds"),
        )
    )
    rollup_keys = (
        F.when(F.col("depth") >= level, F.col(name)).alias(f"level_{level}")
        for level, name in LEVEL_COLUMNS.items()
    )
    return (
        agent_totals.withColumn("depth", F.explode(F.lit(list(LEVEL_COLUMNS))))
        .groupBy("depth", *rollup_keys)
        .agg(
            total("contacts").alias("contacts"),
            F.count_distinct("agent_arn").alias("agents"),
            total("talk_seconds").alias("talk_seconds"),
        )
    )


def overview(
    contact_records: DataFrame,
    evaluation_records: DataFrame,
    analytics_records: DataFrame,
) -> DataFrame:
    """Return one row per contact with its handling details, evaluation scores and analytics results."""
    scores = (
        evaluations.current(evaluation_records, ID, evaluations.SCORE)
        .groupBy(cleaned(ID).alias(ID))
        .agg(
            F.count("*").alias("evaluation_count"),
            F.avg(evaluations.SCORE).alias("mean_score"),
        )
    )
    sentiment = analytics.customer_sentiment().alias("customer_sentiment")
    analyses = analytics.current(
        analytics_records, F.lit(True).alias("has_analysis"), "jobstatus", sentiment
    )
    return (
        contacts.current(
            contact_records,
            "channel",
            "queue_name",
            "agent_username",
            "initiation_timestamp",
        )
        .join(scores, ID, "left")
        .join(analyses, ID, "left")
        .fillna({"evaluation_count": 0, "has_analysis": False})
        .withColumn("customer_sentiment", real_number("customer_sentiment"))
    )

"""Conversation analytics feed: automated analyses of calls and chats, often several per contact."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.clock import to_utc
from dialhouse.feeds.documents import FileFeed, json_column, with_metadata
from dialhouse.functions.json_text import json_value
from dialhouse.functions.logic import evaluate_once
from dialhouse.functions.text import cleaned
from dialhouse.operators.conditions import filter_without_pushdown
from dialhouse.operators.fields import Field
from dialhouse.operators.ranking import keep_first_per_key, keep_max_per_key, row_hash
from dialhouse.operators.schema import lowercase_columns
from dialhouse.sources.windows import DAY_KEYS
from dialhouse.warehouse.layout import TableLayout

ID = "contact_id"

# Top-level fields of an analysis and their content types, in target column order.
FIELDS = {
    "AccountId": "text",
    "Categories": "json",
    "Channel": "text",
    "ContentMetadata": "json",
    "ConversationCharacteristics": "json",
    "CustomModels": "json",
    "CustomerMetadata": "json",
    "JobStatus": "text",
    "LanguageCode": "text",
    "Participants": "json",
    "Transcript": "json",
    "Version": "text",
}
JSON_COLUMNS = tuple(field.lower() for field, kind in FIELDS.items() if kind == "json")
TEXT_COLUMNS = tuple(field.lower() for field, kind in FIELDS.items() if kind == "text")
COLUMNS = (
    *(field.lower() for field in FIELDS),
    "source_file",
    ID,
    "processed_at",
    *DAY_KEYS,
)
HASHED_COLUMNS = tuple(column for column in COLUMNS if column != "processed_at")

# Only these columns may be logged: none of them contains conversation content.
LOGGABLE_COLUMNS = (
    "accountid",
    "channel",
    "jobstatus",
    "languagecode",
    "version",
    "source_file",
    ID,
    "processed_at",
    *DAY_KEYS,
)

TARGET = TableLayout(
    "analytics_target",
    dict.fromkeys(COLUMNS, "string") | {"processed_at": "timestamp_ltz"},
    indexed=(ID,),
)
FILES = FileFeed("analytics", tuple(FIELDS), keeps_source_file=False)


def business_id(records: DataFrame) -> Column:
    customer_metadata = (
        Field.row(records).child("customermetadata").as_struct(["ContactId"])
    )
    return evaluate_once(customer_metadata.child("ContactId").as_text(), cleaned)


def customer_sentiment() -> Column:
    """Extract the customer's overall sentiment from a transformed analysis as a numeric string."""
    return json_value(
        "conversationcharacteristics", "Sentiment", "OverallSentiment", "CUSTOMER"
    )


def target_form(records: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Map records to the 18-column target schema, tolerating missing columns and case or type differences.

    ``contact_id`` and ``source_file`` (the recording that was analysed) come from the customer metadata.
    """
    records = lowercase_columns(records)
    row = Field.row(records)
    records, customer_metadata = with_metadata(
        records, "customermetadata", ["ContactId", "InputS3Uri"]
    )
    column_exprs = {
        **{name: row.child(name).as_text() for name in (*TEXT_COLUMNS, *DAY_KEYS)},
        **{name: json_column(row, name) for name in JSON_COLUMNS},
        "source_file": customer_metadata.child("InputS3Uri").as_text(),
        ID: cleaned(customer_metadata.child("ContactId").as_text()),
        "processed_at": F.lit(to_utc(run_time)),
    }
    return records.select(*(column_exprs[name].alias(name) for name in COLUMNS))


def transform_records_with_id(
    records: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Map records to the target schema and drop those without a contact id."""
    return filter_without_pushdown(target_form(records, run_time), F.isnotnull(ID), ID)


def current(
    records: DataFrame, *columns: Column | str, run_time: datetime | None = None
) -> DataFrame:
    """Return the latest analysis per contact, ranked by partition date, ``source_file`` and row hash, descending.

    If ``columns`` are given, return only those and the id. They are projected before deduplication
    to avoid shuffling full transcripts when only a few derived values are needed.
    """
    rank = F.struct(*DAY_KEYS, "source_file", row_hash(HASHED_COLUMNS)).alias("_rank")
    analyses = transform_records_with_id(records, run_time).select(
        rank, *((ID, *columns) if columns else COLUMNS)
    )
    return keep_max_per_key(analyses, [ID], ["_rank"]).drop("_rank")


def first_delivered(records: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Return the top-ranked analysis from each contact's earliest day, as daily insert-only loads would."""
    order_by = [
        *DAY_KEYS,
        F.desc_nulls_last("source_file"),
        row_hash(HASHED_COLUMNS).desc(),
    ]
    return keep_first_per_key(
        transform_records_with_id(records, run_time), [ID], order_by
    )


def sample_for_logging(analyses: DataFrame, size: int = 10) -> DataFrame:
    """Return the first ``size`` rows by contact id, with only the loggable columns present in the batch."""
    columns = [column for column in LOGGABLE_COLUMNS if column in analyses.columns]
    order_by = sorted(columns, key=lambda column: column != ID)
    sample_df = analyses.select(*columns)
    return (sample_df.orderBy(*order_by) if order_by else sample_df).limit(size)

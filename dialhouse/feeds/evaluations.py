"""Evaluations feed: contact quality assessments, redelivered on every revision."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialhouse.clock import to_utc
from dialhouse.feeds.contact_columns import to_snake_case
from dialhouse.feeds.documents import FileFeed, json_column, with_metadata
from dialhouse.functions.json_text import json_at, json_fields
from dialhouse.functions.text import cleaned, real_number
from dialhouse.operators.fields import Field
from dialhouse.operators.ranking import keep_max_per_key
from dialhouse.operators.schema import lowercase_columns
from dialhouse.sources.windows import DAY_KEYS
from dialhouse.warehouse.layout import TableLayout

ID = "evaluation_id"
SCORE = "evaluation_score_percentage"
STARTED = "evaluation_start_timestamp"
SUBMITTED = "evaluation_submit_timestamp"
JSON_COLUMNS = ("metadata", "sections", "questions")

# Evaluation metadata keys and their SQL types, in target column order.
METADATA_KEYS = {
    "contactId": "string",
    "accountId": "string",
    "instanceId": "string",
    "agentId": "string",
    "evaluationDefinitionTitle": "string",
    "evaluator": "string",
    "evaluationDefinitionId": "string",
    "evaluationDefinitionVersion": "int",
    "evaluationStartTimestamp": "timestamp_ltz",
    "evaluationSubmitTimestamp": "timestamp_ltz",
    "score": "double",
    "creator": "string",
    "autoEvaluated": "boolean",
    "resubmitted": "boolean",
    "evaluationSource": "string",
    "evaluationType": "string",
    "calibrationSessionId": "string",
    "evaluatedParticipantId": "string",
    "evaluatedParticipantRole": "string",
    "evaluationAcknowledgerComment": "string",
    "evaluationAcknowledgedTimestamp": "timestamp_ltz",
    "evaluationAcknowledgedByUserName": "string",
    "evaluationAcknowledgedByUserId": "string",
}
METADATA_COLUMNS = {
    key: SCORE if key == "score" else to_snake_case(key) for key in METADATA_KEYS
}

# Writers wrap mixed numeric values (e.g. 40 and 86.5) in a type tag: {"int": 40}. In order of precedence:
NUMBER_WRAPPERS = ("double", "int", "long", "float", "decimal")

COLUMN_TYPES = {
    "schema_version": "string",
    ID: "string",
    **{METADATA_COLUMNS[key]: sql_type for key, sql_type in METADATA_KEYS.items()},
    **dict.fromkeys((*JSON_COLUMNS, "source_file"), "string"),
    "processed_at": "timestamp_ltz",
    **dict.fromkeys(DAY_KEYS, "string"),
}
TARGET = TableLayout(
    "evaluation_target",
    COLUMN_TYPES,
    required=(ID,),
    partition_by="concat(year, month, day)",
    indexed=(ID, SUBMITTED),
)
FILES = FileFeed(
    "evaluations",
    ("schemaVersion", "evaluationId", *JSON_COLUMNS),
    keeps_source_file=True,
)

# Sort keys for selecting the latest revision and the latest delivery, respectively.
_BY_REVISION = (SUBMITTED, STARTED, *DAY_KEYS, "source_file")
_BY_DELIVERY = (*DAY_KEYS, SUBMITTED, STARTED, "source_file")


def business_id(records: DataFrame) -> Column:
    return cleaned(Field.row(records).child("evaluationid", ID).as_text())


def target_form(
    records: DataFrame,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    *,
    run_time: datetime | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Project records onto the 33 target columns, or a subset, preceded by the ``carry`` passthrough columns.

    Adapts to the batch's schema: names are case-insensitive, columns may be missing, and metadata may be
    a JSON string or a struct. Unparseable values become null, and strings other than the id are unchanged.
    """
    records = lowercase_columns(records)
    row = Field.row(records)
    key_by_column = {
        column: key for key, column in METADATA_COLUMNS.items() if column in columns
    }
    records, metadata = with_metadata(records, "metadata", key_by_column.values())
    if SCORE in columns:
        records = with_score(records, metadata.child("score").as_json())

    def build_column(column: str) -> Column:
        if column == ID:
            return business_id(records)
        if column == SCORE:
            return F.col(SCORE)
        if column == "processed_at":
            return F.lit(to_utc(run_time))
        if column in JSON_COLUMNS:
            return json_column(row, column)
        if column in key_by_column:
            return metadata.child(key_by_column[column]).as_type(COLUMN_TYPES[column])
        if column == "schema_version":
            return row.child("schemaversion", column).as_text()
        return row.child(column, column.replace("_", "")).as_text()

    return records.select(
        *carry, *(build_column(column).alias(column) for column in columns)
    )


def current(
    records: DataFrame, *columns: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each evaluation's latest revision in the target schema, or only its id and ``columns`` if given."""
    return _deduplicate_by_id(
        records,
        _BY_REVISION,
        (ID, *columns) if columns else tuple(COLUMN_TYPES),
        run_time,
    )


def last_delivered(records: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Return the latest revision from each id's last delivery day, matching the result of sequential daily loads."""
    return _deduplicate_by_id(records, _BY_DELIVERY, tuple(COLUMN_TYPES), run_time)


def with_score(rows: DataFrame, score: Column | str) -> DataFrame:
    """Add ``SCORE`` from a JSON score object: the first valid type-wrapped percentage, else the unwrapped value."""
    percentage = F.col("_percentage")
    wrapped = json_fields(
        F.when(percentage.startswith("{"), percentage), NUMBER_WRAPPERS
    )
    candidates = [*(f"_wrapped.{wrapper}" for wrapper in NUMBER_WRAPPERS), percentage]
    return (
        rows.withColumn("_percentage", json_at(score, "percentage"))
        .withColumn("_wrapped", wrapped)
        .withColumn(SCORE, F.coalesce(*map(real_number, candidates)))
    )


def _deduplicate_by_id(
    records: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    run_time: datetime | None,
) -> DataFrame:
    """Keep the latest record per id, breaking ties by highest ``row_id``, or by content if that column is absent."""
    row = Field.row(records)
    if row.child("row_id").exists:
        tiebreaker = row.child("row_id").column
    else:
        order_by = (*order_by, SCORE, "contact_id")
        tiebreaker = F.xxhash64(*(row.child(field).as_text() for field in FILES.fields))
    required_columns = tuple(dict.fromkeys((*columns, *order_by)))
    revisions = target_form(
        records,
        required_columns,
        run_time=run_time,
        carry=[tiebreaker.alias("_last_resort")],
    )
    return keep_max_per_key(
        revisions.filter(F.isnotnull(ID)), [ID], [*order_by, "_last_resort"]
    ).select(*columns)

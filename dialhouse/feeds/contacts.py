"""Flatten and deduplicate contact records, which arrive as one nested row per delivery of a contact version.

A *flattened* record has the columns in ``contact_columns``: cleaned strings, leniently parsed numbers
and booleans, local timestamps, and arrays as JSON strings (``null`` if missing).
A *version* is identified by contact id and update timestamp. Deduplication keeps the most complete
record of each version, and a contact's *current* row is that record for its latest version.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dialhouse.clock import LOCAL_ZONE, to_utc
from dialhouse.feeds.contact_columns import (
    CALL_DATA_ATTRIBUTE,
    CONTACT_COLUMNS,
    DOCUMENT_KEYS,
    HIERARCHY_PATH,
    LEVEL_COLUMNS,
    ContactColumn,
)
from dialhouse.functions.json_text import (
    first_json_object,
    json_fields,
    json_value,
    string_valued_objects,
)
from dialhouse.functions.logic import evaluate_once
from dialhouse.functions.text import cleaned
from dialhouse.functions.times import local_time, timestamp_ntz_literal
from dialhouse.operators.fields import Field
from dialhouse.operators.ranking import (
    content_tiebreaker,
    count_non_null,
    keep_max_per_key,
)
from dialhouse.warehouse.layout import TableLayout

ID = "contact_id"
UPDATED = "last_update_timestamp"
LOADED = "etl_loaded_timestamp"

# Late-arriving duplicates often lack these columns; a record's completeness is how many are non-null.
HANDLING_COLUMNS = (
    "agent_arn",
    "agent_username",
    "agent_routing_profile_name",
    "queue_arn",
    "queue_name",
    "queue_duration",
)

# Columns that identify a stored row's source record and load time.
SUMMARY_COLUMNS = (ID, UPDATED, *HANDLING_COLUMNS, "source_file", LOADED)

COLUMNS = {column.name: column for column in CONTACT_COLUMNS}
TARGET = TableLayout(
    "contact_target",
    {column.name: column.sql_type for column in CONTACT_COLUMNS},
    required=(ID,),
    partition_by=f"date({UPDATED})",
    indexed=(ID, UPDATED),
)

_GROUP = StructType([StructField("GroupName", StringType())])
_HIERARCHY = StructType(
    [StructField(f"Level{level}", _GROUP) for level in LEVEL_COLUMNS]
)


def get_flat_column(records: DataFrame, column: str) -> Column:
    """Return one flattened column expression. The load timestamp and JSON document keys require ``flatten``."""
    return _get_column_cache(records)[column]


def business_id(records: DataFrame) -> Column:
    return get_flat_column(records, ID)


def get_update_timestamp(records: DataFrame) -> Column:
    """Return the update timestamp as an instant, rather than the local time used in flattened records."""
    return Field.row(records).at(COLUMNS[UPDATED].source).as_instant(date_alone=True)


def flatten(
    records: DataFrame,
    columns: Sequence[str] = tuple(COLUMNS),
    *,
    run_time: datetime | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Flatten records into ``columns``, preceded by any pass-through source columns in ``carry``."""
    if any(COLUMNS[column].kind == "key" for column in columns):
        records = _with_parsed_documents(records)
    cache = _get_column_cache(records)
    loaded_at = to_utc(run_time).astimezone(LOCAL_ZONE)
    exprs = (
        (
            timestamp_ntz_literal(loaded_at).alias(LOADED)
            if column == LOADED
            else cache[column]
        )
        for column in columns
    )
    return records.select(*carry, *exprs)


def target_rows(
    *source_dfs: DataFrame, latest_only: bool, run_time: datetime | None = None
) -> DataFrame:
    """All flat columns of every version's best copy or, if ``latest_only``, of every current row.

    The records are ranked before they are flattened, so no JSON is parsed for a copy that loses. If they
    come in several layouts, the winners of each are ranked once more in their common flat form, and a
    remaining tie goes to the layout with more columns, which is the newer one.
    """
    keys, order_by = (
        (["_id"], ["_updated", "_rank"])
        if latest_only
        else (["_id", "_updated"], ["_rank"])
    )
    temp_columns, run_time = [*keys, *order_by], to_utc(run_time)

    def deduplicate(records: DataFrame) -> DataFrame:
        exprs = {
            "_id": business_id(records),
            "_updated": get_update_timestamp(records),
            "_rank": _build_dedup_rank(records),
        }
        return keep_max_per_key(
            records.withColumns(exprs).filter(F.isnotnull("_id")), keys, order_by
        )

    if len(source_dfs) == 1:
        return flatten(deduplicate(*source_dfs), run_time=run_time)
    sorted_dfs = sorted(
        source_dfs, key=lambda records: (len(records.columns), records.schema.json())
    )
    flat_dfs = (
        flatten(
            deduplicate(records),
            run_time=run_time,
            carry=[*temp_columns, F.lit(schema_rank).alias("_layout")],
        )
        for schema_rank, records in enumerate(sorted_dfs)
    )
    return keep_max_per_key(
        reduce(DataFrame.union, flat_dfs), keys, [*order_by, "_layout"]
    ).drop(*temp_columns, "_layout")


def rank_duplicates(
    records: DataFrame, *columns: str, carry: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the version key, ``copy_rank`` and the given flattened columns for records with a contact id."""
    columns = tuple(dict.fromkeys((ID, UPDATED, *columns)))
    return flatten(
        records, columns, carry=[*carry, _build_dedup_rank(records).alias("copy_rank")]
    ).filter(F.isnotnull(ID))


def current(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``contact_id`` and ``columns`` for each contact's current row, reading only the required fields."""
    return keep_max_per_key(
        rank_duplicates(records, *columns), [ID], [UPDATED, "copy_rank"]
    ).select(ID, *columns)


def get_latest_update_times(contacts: DataFrame) -> DataFrame:
    """Return the latest update timestamp for each contact in a flattened table."""
    return (
        contacts.filter(F.isnotnull(ID)).groupBy(ID).agg(F.max(UPDATED).alias(UPDATED))
    )


def with_hierarchy_levels(
    contacts: DataFrame, level_columns: Mapping[int, str] = LEVEL_COLUMNS
) -> DataFrame:
    """Populate ``level_columns`` on flattened rows with the group names in ``agent_hierarchy_groups``."""
    groups = _parse_hierarchy(Field.row(contacts).child("agent_hierarchy_groups"))
    level_exprs = {
        name: cleaned(f"_levels.Level{level}.GroupName")
        for level, name in level_columns.items()
    }
    return (
        contacts.withColumn("_levels", groups.column)
        .withColumns(level_exprs)
        .drop("_levels")
    )


class _FlatColumnCache(dict[str, Column]):
    """Lazily built flattened column expressions for one source schema, keyed by column name."""

    def __init__(self, layout: StructType):
        self._row = Field(layout)

    def __missing__(self, name: str) -> Column:
        return self.setdefault(
            name, _extract_column(self._row, COLUMNS[name]).alias(name)
        )


def _get_column_cache(records: DataFrame) -> _FlatColumnCache:
    return _get_column_cache_for_schema(
        records.schema, records.sparkSession.sparkContext
    )


@lru_cache(maxsize=32)
def _get_column_cache_for_schema(
    layout: StructType, _valid_in: SparkContext
) -> _FlatColumnCache:
    """Cache expressions per schema and SparkContext to avoid thousands of JVM calls in every micro-batch."""
    return _FlatColumnCache(layout)


def _extract_column(row: Field, column: ContactColumn) -> Column:
    _, kind, source = column
    match kind:
        case "text":
            return cleaned(row.at(source).as_text())
        case "time":
            return local_time(row.at(source).as_instant(date_alone=True))
        case "json":
            field = row.at(source)
            return (
                F.coalesce(field.as_json(), F.lit("null"))
                if field.is_nested
                else F.lit("null")
            )
        case "references":
            return F.coalesce(
                string_valued_objects(row.child(*source).as_json()), F.lit("null")
            )
        case "key":
            document, key, *json_path = source
            field_path = f"_{document}.`{key}`"
            return (
                evaluate_once(json_value(field_path, *json_path), cleaned)
                if json_path
                else cleaned(field_path)
            )
        case "level":
            return cleaned(
                _parse_hierarchy(row.at(HIERARCHY_PATH)).at(source).as_text()
            )
        case _:
            return row.at(source).as_type(kind)


def _with_parsed_documents(records: DataFrame) -> DataFrame:
    """Parse each JSON document once, regardless of how many columns are extracted from it."""
    row = Field.row(records)
    documents = {
        f"_{name}": json_fields(row.child(name).as_json(), DOCUMENT_KEYS[name])
        for name in ("attributes", "tags", "segmentattributes")
    }
    call_data = json_fields(
        f"_attributes.{CALL_DATA_ATTRIBUTE}", DOCUMENT_KEYS["call_data"]
    )
    return records.withColumns(documents).withColumn("_call_data", call_data)


def _build_dedup_rank(records: DataFrame) -> Column:
    """Build the sort key that ranks duplicates of a version: completeness, source file, then ``row_id``.

    If the source has no ``row_id``, row content is the final tiebreaker.
    """
    row_id = Field.row(records).child("row_id")
    return F.struct(
        count_non_null(
            get_flat_column(records, column) for column in HANDLING_COLUMNS
        ).alias("completeness"),
        get_flat_column(records, "source_file"),
        (row_id.column if row_id.exists else content_tiebreaker(records)).alias(
            "place"
        ),
    )


def _parse_hierarchy(groups: Field) -> Field:
    """Extract the hierarchy levels from a struct, the first element of an array, or a JSON string."""
    if isinstance(groups.first().data_type, StructType) or not groups.exists:
        return groups.first()
    return Field(
        _HIERARCHY, base=first_json_object(groups.as_json(), _HIERARCHY.simpleString())
    )

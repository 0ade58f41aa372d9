"""DuckDB CTEs and queries for cross-checking each feed's transformations and deduplication."""

from dialhouse.feeds import analytics, evaluations
from dialhouse.feeds.contact_columns import (
    CONTACT_COLUMNS,
    JSON_COLUMNS,
    KEY_COLUMNS,
    LEVEL_COLUMNS,
    SOURCE_TIME_COLUMNS,
    ContactColumn,
)
from dialhouse.feeds.contacts import HANDLING_COLUMNS
from dialhouse.functions.crosscheck import (
    clean,
    qualify_top_row,
    json_value,
    null_if_blank,
    cast_text,
    utc_time,
    valid_json_or_null,
)

RUN_TIME = "TIMESTAMPTZ '2026-09-01 22:30:00+00'"
LOCAL_RUN_TIME = "TIMESTAMP '2026-09-02 00:30:00'"
COMPLETENESS = " + ".join(f"({column} IS NOT NULL)::int" for column in HANDLING_COLUMNS)
DEDUP_CONTACT_VERSIONS = qualify_top_row(
    "contact_id, last_update_timestamp", f"{COMPLETENESS}, source_file, row_id"
)
LATEST_CONTACT = qualify_top_row(
    "contact_id", f"last_update_timestamp, {COMPLETENESS}, source_file, row_id"
)
LATEST_REVISION = qualify_top_row(
    "evaluation_id",
    "evaluation_submit_timestamp, evaluation_start_timestamp, year, month, day, source_file, row_id",
)
LATEST_ANALYSIS = qualify_top_row(
    "contact_id", "year, month, day, source_file, row_hash"
)

_REFERENCES = f"""coalesce(CASE
    WHEN json_type({valid_json_or_null("references_json")}) = 'ARRAY'
     AND list_has_all(['OBJECT'], json_type({valid_json_or_null("references_json")}, '$[*]'))
    THEN to_json(from_json({valid_json_or_null("references_json")}, '["MAP(VARCHAR, VARCHAR)"]'))::varchar END, 'null')"""


def _flat_column_sql(column: ContactColumn) -> str:
    _, kind, source = column
    if kind == "run_time":
        return LOCAL_RUN_TIME
    if kind == "key":
        document = (
            json_value("attributes", "callData")
            if source[0] == "call_data"
            else source[0]
        )
        return clean(json_value(document, *source[1:]))
    sql_by_kind = {
        "text": clean(f"r.{source}"),
        "time": f"{utc_time(f'r.{source}', date_alone=True)} + INTERVAL 2 HOUR",
        "json": f"coalesce(to_json(r.{source})::varchar, 'null')",
        "references": _REFERENCES,
        "level": clean(f"r.agent.HierarchyGroups.{source}"),
    }
    return (
        strip_null_fields(sql_by_kind[kind])
        if kind == "json"
        else sql_by_kind.get(kind, f"r.{source}")
    )


def strip_null_fields(json_text: str) -> str:
    """Build SQL that drops null JSON fields. Quotes inside strings are escaped, so only whole fields match."""
    return rf"""regexp_replace(regexp_replace({json_text}, ',"\w+":null', '', 'g'), '\{{"\w+":null,?', '{{', 'g')"""


def hierarchy_level_sql(level: int) -> str:
    """Build SQL that extracts a level's group name from a flattened row's hierarchy JSON."""
    path = (f"Level{level}", "GroupName")
    object_sql = json_value("agent_hierarchy_groups", *path)
    array_sql = json_value("agent_hierarchy_groups", 0, *path)
    return clean(f"coalesce({object_sql}, {array_sql})")


FLAT_CONTACTS = f"""flat_contacts AS MATERIALIZED (
    SELECT row_id, year, month, day, hour, {clean("lastupdatetimestamp")} AS update_text,
           {", ".join(f"{_flat_column_sql(column)} AS {column.name}" for column in CONTACT_COLUMNS)}
    FROM contact_records r)"""

CURRENT_CONTACTS = f"""{FLAT_CONTACTS},
current_contacts AS MATERIALIZED (SELECT * FROM flat_contacts WHERE contact_id IS NOT NULL {LATEST_CONTACT})"""


def score_sql(document: str) -> str:
    wrapped_exprs = [
        json_value(document, "score", "percentage", wrapper)
        for wrapper in evaluations.NUMBER_WRAPPERS
    ]
    candidate_exprs = [*wrapped_exprs, json_value(document, "score", "percentage")]
    return (
        f"coalesce({', '.join(cast_text(expr, 'double') for expr in candidate_exprs)})"
    )


_METADATA = {
    key: (
        score_sql("metadata")
        if key == "score"
        else cast_text(json_value("metadata", key), kind)
    )
    for key, kind in evaluations.METADATA_KEYS.items()
}

EVALUATION_PROJECTION = f"""
    schemaversion AS schema_version, {clean("evaluationid")} AS evaluation_id,
    {", ".join(f"{_METADATA[key]} AS {name}" for key, name in evaluations.METADATA_COLUMNS.items())},
    {", ".join(f"{null_if_blank(name)} AS {name}" for name in evaluations.JSON_COLUMNS)},
    source_file, {RUN_TIME} AS processed_at, year, month, day"""

EVALUATION_ROWS = f"evaluation_rows AS MATERIALIZED (SELECT row_id, {EVALUATION_PROJECTION} FROM evaluation_records)"

CURRENT_EVALUATIONS = f"""{EVALUATION_ROWS},
current_evaluations AS (SELECT * FROM evaluation_rows WHERE evaluation_id IS NOT NULL {LATEST_REVISION})"""

_ROW_HASH_FIELDS = ", ".join(
    f"""CASE WHEN {name} IS NOT NULL THEN '"{name}":' || to_json({name})::varchar END"""
    for name in analytics.COLUMNS
    if name != "processed_at"
)


def analytics_rows_cte(source: str = "analytics_records") -> str:
    return f"""analytics_rows AS MATERIALIZED (
    SELECT *, sha256('{{' || concat_ws(',', {_ROW_HASH_FIELDS}) || '}}') AS row_hash
    FROM (SELECT {", ".join(analytics.TEXT_COLUMNS)},
                 {", ".join(f"{null_if_blank(name)} AS {name}" for name in analytics.JSON_COLUMNS)},
                 {json_value("customermetadata", "InputS3Uri")} AS source_file,
                 {clean(json_value("customermetadata", "ContactId"))} AS contact_id,
                 {RUN_TIME} AS processed_at, year, month, day
          FROM {source}))"""


CURRENT_ANALYSES = f"""{analytics_rows_cte()},
current_analyses AS (SELECT * FROM analytics_rows WHERE contact_id IS NOT NULL {LATEST_ANALYSIS})"""

CONTACT_ATTRIBUTE_VALUES = (
    f"WITH {FLAT_CONTACTS} SELECT row_id, {', '.join(KEY_COLUMNS)} FROM flat_contacts"
)

CONTACT_NESTED_JSON = (
    f"WITH {FLAT_CONTACTS} SELECT row_id, {', '.join(JSON_COLUMNS)} FROM flat_contacts"
)

CONTACT_LOCAL_TIMES = f"WITH {FLAT_CONTACTS} SELECT row_id, {', '.join(SOURCE_TIME_COLUMNS)} FROM flat_contacts"

CONTACT_HIERARCHY_LEVELS = f"""
WITH {FLAT_CONTACTS}
SELECT 'contact_records' AS source_table, row_id, contact_id, {", ".join(LEVEL_COLUMNS.values())} FROM flat_contacts
UNION ALL
SELECT 'contact_archive', row_id, {clean("contactid")},
       {", ".join(clean(f"agent.hierarchygroups[1].Level{level}.GroupName") for level in LEVEL_COLUMNS)}
FROM contact_archive
"""

EVALUATION_METADATA_FIELDS = f"""
WITH {EVALUATION_ROWS}
SELECT row_id, evaluation_id, {", ".join(evaluations.METADATA_COLUMNS.values())} FROM evaluation_rows
"""

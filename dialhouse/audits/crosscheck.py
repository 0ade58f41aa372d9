"""DuckDB reference SQL for the exact (non-approximate) feed audits, used to cross-check results in tests."""

from dialhouse.audits.queries import STUCK_CONTACT
from dialhouse.feeds import evaluations
from dialhouse.feeds.contact_columns import (
    ATTRIBUTE_KEYS,
    JSON_COLUMNS,
    SOURCE_TIME_COLUMNS,
)
from dialhouse.feeds.contacts import COLUMNS, HANDLING_COLUMNS, LOADED
from dialhouse.feeds.crosscheck import (
    DEDUP_CONTACT_VERSIONS,
    CURRENT_ANALYSES,
    CURRENT_CONTACTS,
    CURRENT_EVALUATIONS,
    EVALUATION_ROWS,
    FLAT_CONTACTS,
    LATEST_CONTACT,
)
from dialhouse.functions.crosscheck import (
    PATH_DAY,
    SIDE_FILE,
    clean,
    qualify_top_row,
    json_value,
    cast_text,
    utc_time,
    valid_json_or_null,
)

LINES_CTE = f"""lines AS MATERIALIZED (
    SELECT *, {SIDE_FILE} AS is_side, {PATH_DAY}, coalesce(trim(line_text, ' ') = '', false) AS is_blank,
           coalesce(json_type({valid_json_or_null("line_text")}) = 'OBJECT', false) AS is_record
    FROM (SELECT 'evaluations' AS feed, * FROM evaluation_files UNION ALL SELECT 'analytics', * FROM analytics_files)),
accepted_records AS MATERIALIZED (SELECT * FROM lines WHERE is_record AND NOT is_side AND year IS NOT NULL)"""

PREPROCESS_STAGE_METRICS = f"""
WITH {LINES_CTE}
SELECT feed, count(source_file) AS total_lines, count(*) FILTER (is_side) AS excluded_lines,
       count(*) FILTER (NOT is_side AND is_blank) AS blank_lines,
       count(*) FILTER (NOT is_side AND NOT is_blank AND NOT is_record) AS corrupt_lines,
       count(*) FILTER (NOT is_side AND is_record) AS raw_records,
       count(*) FILTER (NOT is_side AND is_record AND year IS NULL) AS undated_records,
       raw_records - undated_records AS written_records
FROM (VALUES ('evaluations'), ('analytics')) feeds(feed) LEFT JOIN lines USING (feed) GROUP BY feed
"""

SOURCE_FILE_INVENTORY = f"""
WITH {LINES_CTE}
SELECT feed, source_file, CASE WHEN is_side THEN 'excluded' WHEN year IS NULL THEN 'undated' ELSE 'accepted' END
       AS verdict, year, month, day, count(*) AS line_count
FROM lines GROUP BY ALL
"""

CORRUPT_LINE_QUARANTINE = f"""
WITH {LINES_CTE}
SELECT feed, source_file, line_no,
       CASE WHEN line_text IS NULL THEN 'not_utf8' WHEN ltrim(line_text, ' ')[1] = '{{' THEN 'broken_object'
            ELSE 'not_object' END AS reason, line_text
FROM lines WHERE NOT is_side AND NOT is_blank AND NOT is_record
"""

RAW_SCHEMA_DRIFT = f"""
WITH {LINES_CTE},
fields AS (SELECT *, unnest(list_distinct(json_keys(line_text))) AS field_name FROM accepted_records),
kinds AS (SELECT *, json_type(line_text, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind FROM fields)
SELECT feed, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type, count(*) AS record_count,
       min(concat_ws('-', year, month, day)) AS first_day, max(concat_ws('-', year, month, day)) AS last_day
FROM kinds GROUP BY ALL
"""

LOOKBACK_MISSED_FILES = f"""
WITH {LINES_CTE},
files AS (
    SELECT feed, source_file, year, month, day, max(landed_at) AS landed_at, count(*) AS line_count
    FROM lines WHERE NOT is_side AND year IS NOT NULL GROUP BY ALL),
timed AS (
    SELECT *, ((timezone('UTC', landed_at) + INTERVAL 2 HOUR)::date
               - try_cast(concat_ws('-', year, month, day) AS date))::int AS days_late FROM files)
SELECT feed, source_file,
       CASE WHEN days_late IS NULL THEN 'impossible_date'
            WHEN NOT starts_with(source_file, concat_ws('/', feed, year, month, day) || '/') THEN 'outside_day_folder'
            WHEN days_late > 3 THEN 'late' END AS reason, landed_at, days_late, line_count
FROM timed WHERE reason IS NOT NULL
"""

_FEED_ID_SOURCES = {
    "contacts": ("contact_records", clean("contactid")),
    "evaluations": ("evaluation_records", clean("evaluationid")),
    "analytics": (
        "analytics_records",
        clean(json_value("customermetadata", "ContactId")),
    ),
}

LOAD_QUALITY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(*) AS source_rows, count(*) - count(id) AS missing_id_rows,
        count(id) AS valid_rows, count(id) - count(DISTINCT id) AS duplicates_removed, count(DISTINCT id) AS staged_rows
        FROM (SELECT {business_id} AS id FROM {table})"""
    for feed, (table, business_id) in _FEED_ID_SOURCES.items()
)

ANALYTICS_DEDUP_ROW_HASH = f"""
WITH {CURRENT_ANALYSES}
SELECT contact_id, year, month, day, source_file, version, row_hash, row_count, distinct_rows
FROM current_analyses
JOIN (SELECT contact_id, count(*) AS row_count, count(DISTINCT row_hash) AS distinct_rows
      FROM analytics_rows GROUP BY ALL) USING (contact_id)
"""

_ARCHIVE_CAST_SOURCES = {
    "agent_connection_attempts": "agentconnectionattempts",
    "agent_interaction_duration": "agent.agentinteractionduration",
    "agent_number_of_holds": "agent.numberofholds",
    "queue_duration": "queue.DURATION",
    "contact_lens_enabled": "contactlens.conversationalanalytics.configuration.enabled",
    "quality_agent_audio_score": "qualitymetrics.agent.audio.qualityscore",
}
_CAST_SPECS = [
    *(
        ("contact_records", name, COLUMNS[name].source, utc_time("v", date_alone=True))
        for name in SOURCE_TIME_COLUMNS
    ),
    *(
        ("contact_archive", name, field, cast_text("v", COLUMNS[name].kind))
        for name, field in _ARCHIVE_CAST_SOURCES.items()
    ),
]

CAST_LOSS_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{name}' AS column_name, count(v) AS filled_count,
        count(v) FILTER (lost) AS lost_count, min(v) FILTER (lost) AS least_lost_value
        FROM (SELECT {clean(field)} AS v, {cast_expr} IS NULL AS lost FROM {table})"""
    for table, name, field, cast_expr in _CAST_SPECS
)

ATTRIBUTE_KEY_DRIFT = f"""
WITH known(known_as) AS (SELECT unnest({list(ATTRIBUTE_KEYS)})),
uses AS (
    SELECT unnest(list_distinct(json_keys({valid_json_or_null("attributes")}))) AS attribute_key,
           {clean("contactid")} AS contact_id, concat_ws('-', year, month, day) AS arrived FROM contact_records)
SELECT attribute_key, count(*) AS row_count, count(DISTINCT contact_id) AS contact_count,
       min(arrived) AS first_day, max(arrived) AS last_day, known_as
FROM uses LEFT JOIN known ON lower(attribute_key) = lower(known_as) AND strlen(attribute_key) = strlen(known_as)
WHERE attribute_key <> 'callData' AND attribute_key IS DISTINCT FROM known_as GROUP BY ALL
"""

_EVALUATION_STRING_COLUMNS = ", ".join(
    name for name, dtype in evaluations.COLUMN_TYPES.items() if dtype == "string"
)

COLUMN_WIDTH_OVERFLOW = f"""
WITH {EVALUATION_ROWS},
cells AS (
    UNPIVOT (SELECT row_id, evaluation_id AS id, {_EVALUATION_STRING_COLUMNS} FROM evaluation_rows)
    ON COLUMNS(* EXCLUDE (row_id, id)) INTO NAME column_name VALUE cell),
limits AS (
    SELECT column_name, min(max_bytes) AS max_bytes FROM warehouse_columns
    WHERE environment = 'prod' AND table_name = 'evaluation_target' GROUP BY ALL)
SELECT row_id, column_name, id AS evaluation_id, strlen(cell) AS byte_length, max_bytes
FROM cells JOIN limits USING (column_name) WHERE strlen(cell) > max_bytes
"""

MERGE_CHANGE_PREVIEW = f"""
WITH {CURRENT_CONTACTS},
effects AS (
    SELECT s.contact_id, s.last_update_timestamp AS incoming_timestamp,
           max(t.last_update_timestamp) AS stored_timestamp, count(t.contact_id) AS target_rows,
           count(t.contact_id) FILTER (
               t.last_update_timestamp IS NULL OR t.last_update_timestamp < s.last_update_timestamp) AS rows_replaced
    FROM current_contacts s LEFT JOIN contact_target t ON s.contact_id = t.contact_id GROUP BY 1, 2)
SELECT contact_id, CASE WHEN target_rows = 0 THEN 'insert' WHEN rows_replaced > 0 THEN 'update' ELSE 'keep' END
       AS action, * EXCLUDE (contact_id)
FROM effects
"""

UPSERT_REGRESSIONS = f"""
WITH {CURRENT_EVALUATIONS},
stored AS (
    SELECT * FROM evaluation_target
    {qualify_top_row("evaluation_id", "evaluation_submit_timestamp, evaluation_score_percentage")})
SELECT evaluation_id, t.evaluation_submit_timestamp AS stored_submit_timestamp,
       s.evaluation_submit_timestamp AS incoming_submit_timestamp, t.evaluation_score_percentage AS stored_score,
       s.evaluation_score_percentage AS incoming_score, s.source_file
FROM stored t JOIN current_evaluations s USING (evaluation_id)
WHERE stored_submit_timestamp IS NOT NULL AND coalesce(incoming_submit_timestamp < stored_submit_timestamp, true)
"""

ORPHAN_RECORDS = f"""
WITH {CURRENT_EVALUATIONS}, {CURRENT_ANALYSES},
known(contact_id) AS (
    SELECT {clean("contactid")} FROM contact_records UNION SELECT {clean("contactid")} FROM contact_archive)
SELECT feed, record_id, contact_id, IF(contact_id IS NULL, 'no_contact_id', 'unknown_contact') AS reason
FROM (SELECT 'evaluations' AS feed, evaluation_id AS record_id, {clean("contact_id")} AS contact_id
      FROM current_evaluations UNION ALL SELECT 'analytics', contact_id, contact_id FROM current_analyses)
ANTI JOIN known USING (contact_id)
"""

TRACE_CONTACT = f"""
WITH {FLAT_CONTACTS},
own AS (SELECT * FROM flat_contacts WHERE contact_id = '{STUCK_CONTACT}'),
stages AS (
    SELECT 'source' AS stage, * FROM own UNION ALL SELECT 'flattened', * FROM own
    UNION ALL (SELECT 'versions', * FROM own {DEDUP_CONTACT_VERSIONS}) UNION ALL (SELECT 'latest', * FROM own {LATEST_CONTACT}))
SELECT stage, row_number() OVER (
           PARTITION BY stage ORDER BY IF(stage = 'source', update_text, NULL) NULLS FIRST,
           last_update_timestamp NULLS FIRST, source_file NULLS FIRST, row_id)::int AS place,
       row_id, last_update_timestamp, {", ".join(HANDLING_COLUMNS)}, source_file
FROM stages QUALIFY place <= 200
"""

SAFE_LOG_SAMPLE = f"""
WITH {CURRENT_ANALYSES}
SELECT accountid, channel, jobstatus, languagecode, version, source_file, contact_id, processed_at, year, month, day
FROM current_analyses ORDER BY contact_id LIMIT 10
"""

_CONTACT_STRING_COLUMNS = ", ".join(
    name for name, column in COLUMNS.items() if column.sql_type == "string"
)

CONTACT_WIDTH_OVERFLOW = f"""
WITH {FLAT_CONTACTS},
texts AS (
    UNPIVOT (SELECT row_id, contact_id AS id, {_CONTACT_STRING_COLUMNS} FROM flat_contacts)
    ON {_CONTACT_STRING_COLUMNS} INTO NAME column_name VALUE text),
widths AS (
    SELECT column_name, min(max_bytes) AS max_bytes FROM warehouse_columns
    WHERE environment = 'prod' AND table_name = 'contact_target' GROUP BY column_name)
SELECT row_id, id AS contact_id, column_name, strlen(text) AS byte_length, max_bytes
FROM texts JOIN widths USING (column_name) WHERE strlen(text) > max_bytes
"""

BACKFILL_CANDIDATES = f"""
WITH {CURRENT_CONTACTS},
judged AS (
    SELECT year, month, day, hour, contact_id NOT IN (SELECT contact_id FROM contact_target) AS missing,
           last_update_timestamp IS NULL OR EXISTS (
               SELECT 1 FROM contact_target t
               WHERE t.contact_id = c.contact_id AND t.last_update_timestamp >= c.last_update_timestamp) AS caught_up
    FROM current_contacts c)
SELECT year, month, day, hour, count(*) AS current_contacts, count(*) FILTER (missing) AS missing_contacts,
       count(*) FILTER (NOT missing AND NOT caught_up) AS stale_contacts
FROM judged GROUP BY ALL HAVING missing_contacts + stale_contacts > 0
"""

_NON_NULL_FLAGS = ", ".join(
    (
        f"{name} <> 'null' AS {name}"
        if name in JSON_COLUMNS
        else f"{name} IS NOT NULL AS {name}"
    )
    for name in COLUMNS
    if name != LOADED
)

COLUMN_FILL_RATES = f"""
WITH {FLAT_CONTACTS},
cells AS (
    UNPIVOT (SELECT concat_ws('-', year, month, day) AS partition_day, {_NON_NULL_FLAGS} FROM flat_contacts)
    ON COLUMNS(* EXCLUDE partition_day) INTO NAME column_name VALUE filled)
SELECT *, fill_rate - lag(fill_rate) OVER (PARTITION BY column_name ORDER BY partition_day) AS change
FROM (SELECT partition_day, column_name, count(*) FILTER (filled) AS filled_count, count(*) AS row_count,
             filled_count / row_count AS fill_rate
      FROM cells GROUP BY 1, 2)
"""

"""DuckDB SQL reference implementations of the warehouse checks, used by the tests to verify results."""

from dialhouse.feeds.contact_columns import CONTACT_COLUMNS, JSON_COLUMNS, LEVEL_COLUMNS
from dialhouse.feeds.contacts import COLUMNS, LOADED, SUMMARY_COLUMNS
from dialhouse.feeds.crosscheck import (
    DEDUP_CONTACT_VERSIONS,
    FLAT_CONTACTS,
    hierarchy_level_sql,
)
from dialhouse.functions.crosscheck import clean, json_value

CHECK_SCHEMA_DIFF = """
WITH t AS (
    SELECT * FROM warehouse_columns WHERE table_name IN ('contact_target', 'evaluation_target', 'analytics_target')),
s AS (
    SELECT * REPLACE (table_name[:-9] AS table_name) FROM warehouse_columns
    WHERE table_name IN ('contact_target_staging', 'evaluation_target_staging', 'analytics_target_staging'))
SELECT environment, table_name, ordinal_position, t.column_name AS target_column, s.column_name AS staging_column,
       t.data_type AS target_type, s.data_type AS staging_type
FROM t FULL JOIN s USING (environment, table_name, ordinal_position)
WHERE coalesce(t.column_name, '') <> coalesce(s.column_name, '')
   OR coalesce(t.data_type, '') <> coalesce(s.data_type, '')
"""

CATALOG_TEXT_COLUMNS = """
SELECT environment, table_name, count(*) AS text_column_count,
       string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_list
FROM warehouse_columns WHERE regexp_matches(data_type, '^(character|varchar|text)') GROUP BY ALL
"""

CATALOG_HIERARCHY_COLUMNS = """
SELECT * EXCLUDE (max_bytes) FROM warehouse_columns
WHERE table_name IN ('contact_target', 'contact_target_staging') AND starts_with(column_name, 'agent_hierarchy_level_')
"""

CHECK_LOAD_COVERAGE = """
SELECT count(*) AS total_rows, count(DISTINCT contact_id) AS distinct_contacts,
       min(initiation_timestamp) AS earliest_contact, max(initiation_timestamp) AS latest_contact,
       max(last_update_timestamp) AS latest_update, max(etl_loaded_timestamp) AS latest_etl_load,
       total_rows = distinct_contacts AS one_row_per_contact
FROM contact_target
"""

CHECK_DUPLICATE_KEYS = """
SELECT table_name, key_value, count(*) AS record_count
FROM (SELECT 'contact_target' AS table_name, contact_id AS key_value FROM contact_target
      UNION ALL SELECT 'evaluation_target', evaluation_id FROM evaluation_target
      UNION ALL SELECT 'analytics_target', contact_id FROM analytics_target)
GROUP BY ALL HAVING count(*) > 1
"""

_TEXT_COLUMNS = ", ".join(
    c.name
    for c in CONTACT_COLUMNS
    if c.sql_type == "string" and c.name not in JSON_COLUMNS
)

BLANK_STRING_REPORT = f"""
SELECT column_name, count(*) AS empty_value_count
FROM (UNPIVOT (SELECT {_TEXT_COLUMNS} FROM contact_target) ON COLUMNS(*) INTO NAME column_name VALUE stored)
WHERE trim(stored, ' ') = '' GROUP BY ALL
"""

CHECK_HIERARCHY_POPULATION = f"""
SELECT count(*) AS total_rows, count(nullif(agent_hierarchy_groups, 'null')) AS hierarchy_json_count,
    {", ".join(f"count({name}) AS level_{n}_count" for n, name in LEVEL_COLUMNS.items())},
    {", ".join(f"count(*) FILTER (trim({name}, ' ') = '') AS level_{n}_empty" for n, name in LEVEL_COLUMNS.items())}
FROM contact_target
"""

_LEVEL_PAIRS = ", ".join(
    f"{hierarchy_level_sql(n)} AS expected_level_{n}, {name} AS actual_level_{n}"
    for n, name in LEVEL_COLUMNS.items()
)

CHECK_HIERARCHY_COLUMNS = f"""
SELECT * FROM (SELECT contact_id, {_LEVEL_PAIRS} FROM contact_target WHERE agent_hierarchy_groups IS NOT NULL)
WHERE {" OR ".join(f"expected_level_{n} IS DISTINCT FROM actual_level_{n}" for n in LEVEL_COLUMNS)}
"""

HIERARCHY_POPULATED_CONTACTS = f"""
SELECT contact_id, {", ".join(LEVEL_COLUMNS.values())}, agent_hierarchy_groups
FROM contact_target WHERE coalesce({", ".join(LEVEL_COLUMNS.values())}) IS NOT NULL
"""

NEWEST_LOADED_CONTACTS = f"""
SELECT {", ".join(SUMMARY_COLUMNS)} FROM contact_target
ORDER BY etl_loaded_timestamp DESC NULLS LAST, {", ".join(f"{name} NULLS FIRST" for name in SUMMARY_COLUMNS[:-1])}
LIMIT 100
"""

_RECONCILE_CTES = """
expected AS (
    SELECT contact_id, max(last_update_timestamp) + INTERVAL 2 HOUR AS expected_timestamp
    FROM contact_history WHERE contact_id IS NOT NULL GROUP BY ALL),
actual AS (
    SELECT contact_id, max(last_update_timestamp) AS actual_timestamp, count(*) AS stored
    FROM contact_target GROUP BY ALL)
"""

CHECK_LATEST_STATUS = f"""
WITH {_RECONCILE_CTES}
SELECT CASE WHEN stored > 1 THEN 'DUPLICATE' WHEN expected_timestamp = actual_timestamp THEN 'LATEST MATCHES'
            ELSE 'TIMESTAMP MISMATCH' END AS validation_status, count(*) AS contact_count
FROM expected JOIN actual USING (contact_id) GROUP BY ALL
"""

CHECK_FULL_RECONCILE = f"""
WITH {_RECONCILE_CTES}
SELECT CASE WHEN t.contact_id IS NULL THEN 'MISSING_FROM_FLATTENED' WHEN e.contact_id IS NULL THEN 'EXTRA_IN_FLATTENED'
            WHEN expected_timestamp <> last_update_timestamp THEN 'TIMESTAMP_MISMATCH'
            ELSE 'LATEST_MATCHES' END AS validation_status, count(*) AS contact_count
FROM expected e FULL JOIN contact_target t ON e.contact_id = t.contact_id GROUP BY ALL
"""

RECONCILE_DIFFERENCES = f"""
WITH {_RECONCILE_CTES}
SELECT contact_id,
       CASE WHEN stored IS NULL THEN 'MISSING' WHEN expected.contact_id IS NULL THEN 'EXTRA'
            WHEN stored > 1 THEN 'DUPLICATE'
            WHEN expected_timestamp IS NOT DISTINCT FROM actual_timestamp THEN NULL
            WHEN expected_timestamp IS NULL OR actual_timestamp IS NULL THEN 'NULL_TIME'
            WHEN expected_timestamp - actual_timestamp = INTERVAL 2 HOUR THEN 'NOT_SHIFTED'
            WHEN actual_timestamp < expected_timestamp THEN 'STALE' ELSE 'AHEAD' END AS fault,
       expected_timestamp, actual_timestamp, coalesce(stored, 0) AS target_rows
FROM expected FULL JOIN actual USING (contact_id) WHERE fault IS NOT NULL
"""

_SHIFT_PAIRS_CTES = """
starts AS (
    SELECT contact_id, initiation_timestamp AS source_utc FROM contact_history
    WHERE initiation_timestamp >= TIMESTAMP '2026-08-31 22:30:00'
    QUALIFY row_number() OVER (
        PARTITION BY contact_id ORDER BY last_update_timestamp DESC NULLS FIRST, initiation_timestamp DESC) = 1),
pairs AS (
    SELECT contact_id, source_utc, source_utc + INTERVAL 2 HOUR AS expected_local,
           initiation_timestamp AS flattened_timestamp,
           IF(initiation_timestamp = expected_local, 'MATCH', 'MISMATCH') AS validation_status
    FROM starts JOIN contact_target USING (contact_id))
"""

CHECK_LOCAL_SHIFT_ROWS = f"""
WITH {_SHIFT_PAIRS_CTES} SELECT * FROM pairs ORDER BY source_utc DESC, contact_id, flattened_timestamp NULLS FIRST LIMIT 100
"""

CHECK_LOCAL_SHIFT_SUMMARY = f"""
WITH {_SHIFT_PAIRS_CTES} SELECT validation_status, count(*) AS record_count FROM pairs GROUP BY ALL
"""

_COMPARED_COLUMNS = [name for name in COLUMNS if name != LOADED]
_DIFF_EXPRESSIONS = ", ".join(
    f"t.{name} IS DISTINCT FROM s.{name} AS {name}" for name in _COMPARED_COLUMNS
)

CHECK_COLUMN_VALUES = f"""
WITH {FLAT_CONTACTS},
versions AS (SELECT * FROM flat_contacts {DEDUP_CONTACT_VERSIONS}),
cells AS (
    UNPIVOT (SELECT {_DIFF_EXPRESSIONS} FROM contact_target t JOIN versions s
             ON t.contact_id = s.contact_id AND t.last_update_timestamp IS NOT DISTINCT FROM s.last_update_timestamp)
    ON COLUMNS(*) INTO NAME column_name VALUE differs)
SELECT column_name, count(*) FILTER (differs) AS differing_rows, count(differs) AS compared_rows,
       (SELECT count(*) FROM contact_target) - compared_rows AS unpaired_rows
FROM (SELECT unnest({_COMPARED_COLUMNS}) AS column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

CHECK_LOAD_GAPS = f"""
SELECT feed, year, month, day, count(DISTINCT id) AS delivered_ids, count(DISTINCT id) FILTER (missing) AS missing_ids
FROM (SELECT 'evaluations' AS feed, year, month, day, {clean("evaluationid")} AS id,
             id NOT IN (SELECT evaluation_id FROM evaluation_target) AS missing
      FROM evaluation_records
      UNION ALL
      SELECT 'analytics', year, month, day, {clean(json_value("customermetadata", "ContactId"))} AS id,
             id NOT IN (SELECT contact_id FROM analytics_target)
      FROM analytics_records)
GROUP BY ALL
"""

"""DuckDB reference queries that the tests compare with the output of the warehouse jobs."""

from dialhouse.feeds.contacts import COLUMNS, HANDLING_COLUMNS, SUMMARY_COLUMNS
from dialhouse.feeds.crosscheck import COMPLETENESS
from dialhouse.functions.crosscheck import clean, qualify_top_row
from dialhouse.warehouse.queries import HANDOVER_COLUMNS

WAREHOUSE_CREATE_TABLES = """
WITH sizes AS (
    SELECT 'contact_target' AS table_name, count(*) AS size FROM contact_target
    UNION ALL SELECT 'evaluation_target', count(*) FROM evaluation_target
    UNION ALL SELECT 'analytics_target', count(*) FROM analytics_target)
SELECT table_name || unnest(['', '_staging']) AS table_name, ordinal_position::int AS ordinal_position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       unnest([size, 0]) AS row_count
FROM information_schema.columns JOIN sizes USING (table_name)
"""

STAGING_CSV_HANDOVER = f"SELECT {', '.join(HANDOVER_COLUMNS)} FROM contact_target"

_CLEANED_COLUMNS = ", ".join(
    f"{clean(name)} AS {name}" if COLUMNS[name].kind == "text" else name
    for name in SUMMARY_COLUMNS
)
_RANKING = f"last_update_timestamp, {COMPLETENESS}, source_file, etl_loaded_timestamp, {', '.join(HANDLING_COLUMNS)}"

TARGET_REPAIR = f"""
SELECT * FROM (SELECT {_CLEANED_COLUMNS} FROM contact_target)
WHERE contact_id IS NOT NULL {qualify_top_row("contact_id", _RANKING)}
"""

"""DuckDB SQL for the landed page checks."""

from spendloom.common_sql import SOURCE_COLUMNS_SQL, PAGES_CTE, RECORDS_CTE
from spendloom.schema import CELLS, SOURCE_FIELD_NAMES

_EXPECTED = str(list(SOURCE_FIELD_NAMES))

LANDED_PAGE_SCAN = f"WITH {RECORDS_CTE} SELECT object_key, record_index, {SOURCE_COLUMNS_SQL} FROM records"

LANDED_PAGE_VALIDATION = f"""
WITH {PAGES_CTE}
SELECT object_key, record_count,
       CASE WHEN record_count IS NULL THEN 'unreadable'
            WHEN start_offset IS NULL THEN 'no_range'
            WHEN record_count = 0 THEN 'empty'
            WHEN record_count != end_offset - start_offset THEN 'count_mismatch'
            WHEN list_bool_and([list_has_all(json_keys(record), {_EXPECTED}) FOR record IN objects]) THEN 'ok'
            ELSE 'missing_fields' END AS verdict
FROM pages
"""

DUPLICATE_PAGES = f"""
WITH {PAGES_CTE}
SELECT object_key, size_bytes,
       first_value(object_key) OVER (PARTITION BY body ORDER BY landed_at, object_key) AS original_key,
       count(*) OVER (PARTITION BY body) AS group_size
FROM pages WHERE record_count > 0 QUALIFY object_key != original_key
"""

SCHEMA_DRIFT_REPORT = f"""
WITH {RECORDS_CTE},
fields AS (SELECT object_key, landed_at, field.key AS field_name, field.type FROM records, json_each(record) AS field)
SELECT field_name, field_name IN {_EXPECTED} AS is_expected,
       count(DISTINCT object_key) AS file_count, count(object_key) AS record_count,
       (SELECT count(*) FROM records) - count(object_key) AS missing_count,
       count(*) FILTER (type NOT IN ('VARCHAR', 'NULL')) AS non_string_count,
       min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at
FROM (SELECT unnest({_EXPECTED}) AS field_name) FULL JOIN fields USING (field_name)
GROUP BY field_name
"""

SOURCE_REVISION_CHECK = f"""
WITH {RECORDS_CTE},
cells AS (
    SELECT object_key, row_offset, unnest({list(CELLS)}) AS column_name,
           unnest([{", ".join(f"records.{cell}" for cell in CELLS)}]) AS landed_value,
           unnest([{", ".join(f"source_records.{cell}" for cell in CELLS)}]) AS source_value
    FROM records JOIN source_records USING (row_offset))
SELECT * FROM cells WHERE landed_value IS DISTINCT FROM source_value
"""

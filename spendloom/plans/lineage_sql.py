"""DuckDB reference queries for the lineage reports."""

from spendloom.common_sql import (
    ROW_KEY_SQL,
    LISTED_FILES_CTE,
    PAGES_CTE,
    RECORDS_CTE,
    REPORTED_FILES_CTE,
    null_safe_equal_sql,
    typed_rows_sql,
)

MANIFEST_REGRESSIONS = f"""
WITH {LISTED_FILES_CTE},
chain AS (
    SELECT version_id, lag(version_id) OVER (ORDER BY written_at, version_id) AS previous_version_id
    FROM manifest_versions WHERE json_type(if(json_valid(body), body, NULL)) = 'OBJECT'),
files AS (
    SELECT chain.*, object_key, bool_or(listed.version_id = chain.version_id) AS is_listed,
           bool_or(listed.version_id != chain.version_id) AS was_listed
    FROM chain LEFT JOIN listed ON listed.version_id IN (chain.version_id, previous_version_id) GROUP BY ALL)
SELECT version_id, previous_version_id, count(*) FILTER (is_listed) AS listed_count,
       count(*) FILTER (NOT was_listed) AS added_count, count(*) FILTER (NOT is_listed) AS dropped_count
FROM files GROUP BY ALL
"""

FILE_PROCESSING_LAG = f"""
WITH {PAGES_CTE}, {REPORTED_FILES_CTE}
SELECT object_key, landed_at, count(DISTINCT run_id) AS run_count, min(ended_at) AS first_loaded_at,
       (epoch_us(min(ended_at)) - epoch_us(landed_at)) / 1e6 AS lag_seconds
FROM pages LEFT JOIN reported USING (object_key) GROUP BY object_key, landed_at
"""

SNAPSHOT_HISTORY = f"""
WITH {RECORDS_CTE},
offers AS (
    SELECT {ROW_KEY_SQL}, landed_at, object_key, max(total_spending) AS total_spending,
           dense_rank() OVER (PARTITION BY {ROW_KEY_SQL} ORDER BY max(total_spending) NULLS FIRST) AS height
    FROM ({typed_rows_sql("records", "landed_at", "object_key")}) GROUP BY {ROW_KEY_SQL}, landed_at, object_key),
raises AS (
    SELECT * FROM offers
    QUALIFY height > coalesce(max(height) OVER (PARTITION BY {ROW_KEY_SQL} ORDER BY landed_at, object_key
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
SELECT {ROW_KEY_SQL}, (row_number() OVER arrival)::int AS version_no, total_spending, object_key,
       landed_at AS valid_from, lead(landed_at) OVER arrival AS valid_to
FROM raises WINDOW arrival AS (PARTITION BY {ROW_KEY_SQL} ORDER BY landed_at, object_key)
"""

LOST_LOAD_AUDIT = f"""
WITH {RECORDS_CTE}, {LISTED_FILES_CTE},
processed AS (SELECT * FROM records SEMI JOIN listed USING (object_key)),
offers AS (
    SELECT object_key, {ROW_KEY_SQL}, max(total_spending) AS spending
    FROM ({typed_rows_sql("processed", "object_key")}) GROUP BY ALL),
stored AS (SELECT {ROW_KEY_SQL}, max(total_spending) AS spending FROM loaded_spending GROUP BY ALL)
SELECT object_key, count(*) AS key_count, count(*) - count(stored.year) AS missing_keys,
       count(stored.year) FILTER (coalesce(offers.spending > stored.spending, offers.spending NOTNULL)) AS lower_keys
FROM offers LEFT JOIN stored ON {null_safe_equal_sql(ROW_KEY_SQL, "offers", "stored")}
GROUP BY object_key HAVING missing_keys + lower_keys > 0
"""

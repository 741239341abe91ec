"""DuckDB reference queries for the landing area reports."""

from spendloom.common_sql import LISTED_FILES_CTE, PAGES_CTE, RESUME_OFFSET_CTE

LANDED_FILE_LISTING = f"""
WITH {PAGES_CTE}
SELECT object_key, split_part(object_key, '/', -1) AS file_name, objects.size_bytes, objects.landed_at,
       pages.body IS NOT NULL AS is_page_file, start_offset, end_offset, name_date
FROM landed_files AS objects LEFT JOIN pages USING (object_key)
WHERE starts_with(object_key, 'drugs/spending_data/')
"""

RESUME_OFFSET = f"WITH {RESUME_OFFSET_CTE} SELECT * FROM resume"

PENDING_FILES = f"""
WITH {PAGES_CTE}, {LISTED_FILES_CTE}
SELECT object_key, size_bytes, landed_at FROM pages ANTI JOIN listed USING (object_key)
"""

RUN_REPORT = f"""
WITH {PAGES_CTE}, {LISTED_FILES_CTE},
files AS (
    SELECT landed_files.size_bytes, record_count,
           CASE WHEN pages.body IS NULL THEN 'ignored'
                WHEN object_key IN (SELECT object_key FROM listed) THEN 'already_processed'
                WHEN record_count IS NULL THEN 'unreadable' ELSE 'loaded' END AS status
    FROM landed_files LEFT JOIN pages USING (object_key))
SELECT status, count(size_bytes) AS file_count, coalesce(sum(size_bytes), 0)::bigint AS total_bytes,
       coalesce(sum(5 * record_count) FILTER (status = 'loaded'), 0)::bigint AS long_rows
FROM (SELECT unnest(['ignored', 'already_processed', 'unreadable', 'loaded']) AS status) LEFT JOIN files USING (status)
GROUP BY status
"""

OFFSET_COVERAGE = f"""
WITH {PAGES_CTE},
claims AS (SELECT start_offset, end_offset FROM pages WHERE start_offset < end_offset),
bounds AS (SELECT start_offset AS bound FROM claims UNION SELECT end_offset FROM claims UNION SELECT 0),
changes AS (
    SELECT bound, count(start_offset) AS claim_count
    FROM bounds LEFT JOIN claims ON start_offset <= bound AND bound < end_offset GROUP BY bound
    QUALIFY claim_count IS DISTINCT FROM lag(claim_count) OVER (ORDER BY bound))
SELECT bound AS start_offset, lead(bound) OVER (ORDER BY bound) AS end_offset, claim_count,
       CASE claim_count WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END AS coverage
FROM changes QUALIFY end_offset IS NOT NULL
"""

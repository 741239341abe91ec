"""DuckDB SQL for each stream's expected final state, which must not depend on batch boundaries or restarts."""

from spendloom.common_sql import (
    SOURCE_COLUMNS_SQL,
    DEDUPED_SPENDING_CTE,
    ROW_KEY_SQL,
    PAGES_CTE,
    RECORDS_CTE,
    REPORTED_FILES_CTE,
    best_rows,
    landed_pages_sql,
    typed_rows_sql,
)

STREAM_FILE_INGEST = f"""
WITH {RECORDS_CTE} {best_rows(f"SELECT * FROM published_spending UNION ALL {typed_rows_sql('records')}")}
"""

STREAM_SOURCE_LANDING = landed_pages_sql(
    "SELECT row_offset // 1000 * 1000 AS start_offset, row_offset FROM source_records"
)

STREAM_KEEP_MAX = best_rows(
    typed_rows_sql("source_records"),
    f"count(*) OVER (PARTITION BY {ROW_KEY_SQL}) AS rows_seen",
)

STREAM_RECORD_DEDUP = f"""
WITH {RECORDS_CTE} SELECT DISTINCT row_offset, {SOURCE_COLUMNS_SQL} FROM records WHERE row_offset IS NOT NULL
"""

STREAM_MANUFACTURER_TOTALS = f"""
WITH {DEDUPED_SPENDING_CTE}
SELECT manufacturer_name, year, count(*) AS product_count, sum(spending) AS spending FROM kept GROUP BY ALL
"""

STREAM_DAILY_LANDING_VOLUME = f"""
WITH {PAGES_CTE}
SELECT landed_at::date AS landing_date, count(*) AS file_count, sum(size_bytes)::bigint AS total_bytes,
       count(*) - count(record_count) AS unreadable_files, coalesce(sum(record_count), 0)::bigint AS record_count
FROM pages GROUP BY landing_date
"""

STREAM_OVERDUE_FILES = f"""
WITH {PAGES_CTE}, {REPORTED_FILES_CTE}
SELECT object_key, landed_at, landed_at + INTERVAL 24 HOURS AS due_at FROM pages
WHERE NOT EXISTS (SELECT 1 FROM reported WHERE reported.object_key = pages.object_key
                  AND ended_at BETWEEN landed_at AND landed_at + INTERVAL 24 HOURS)
"""

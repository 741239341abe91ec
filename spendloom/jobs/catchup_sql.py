"""DuckDB reference query for monthly snapshot version expiry."""

from spendloom.common_sql import ROW_KEY_SQL, RECORDS_CTE, typed_rows_sql

SNAPSHOT_VERSION_EXPIRY = f"""
WITH {RECORDS_CTE},
yearly AS MATERIALIZED ({typed_rows_sql("records", "object_key", "strftime(landed_at, '%Y-%m') AS month")}),
months AS (
    SELECT month AS landing_month, count(DISTINCT object_key) AS files_processed,
           row_number() OVER (ORDER BY month DESC) <= 2 AS retained
    FROM yearly GROUP BY month),
kept AS (
    SELECT landing_month, {ROW_KEY_SQL}, max(total_spending) AS spending
    FROM months JOIN yearly ON month <= landing_month WHERE retained GROUP BY ALL),
totals AS (
    SELECT landing_month, count(*) AS snapshot_rows,
           coalesce(sum(spending::double) FILTER (isfinite(spending)), 0) AS spending
    FROM kept GROUP BY ALL)
SELECT * FROM months LEFT JOIN totals USING (landing_month)
"""

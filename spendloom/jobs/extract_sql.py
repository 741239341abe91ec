"""DuckDB SQL equivalents of the extract and backfill jobs."""

from spendloom.common_sql import RECORDS_CTE, RESUME_OFFSET_CTE, landed_pages_sql

_PENDING_OFFSETS_SQL = """
SELECT resume_offset + (row_offset - resume_offset) // 1000 * 1000 AS start_offset, row_offset
FROM source_records JOIN resume ON row_offset >= resume_offset
"""
LAND_NEW_PAGES = f"WITH {RESUME_OFFSET_CTE} {landed_pages_sql(_PENDING_OFFSETS_SQL)}"

LANDING_GAP_BACKFILL = f"""
WITH {RECORDS_CTE}, {RESUME_OFFSET_CTE},
missing AS (
    SELECT row_offset, row_offset - row_number() OVER (ORDER BY row_offset) AS island
    FROM source_records ANTI JOIN records USING (row_offset) WHERE row_offset < (SELECT resume_offset FROM resume)),
runs AS (SELECT row_offset, min(row_offset) OVER (PARTITION BY island) AS run_start FROM missing)
{landed_pages_sql("SELECT run_start + (row_offset - run_start) // 1000 * 1000 AS start_offset, row_offset FROM runs")}
"""

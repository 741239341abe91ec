"""DuckDB reference query for landing zone compaction."""

from spendloom.common_sql import SOURCE_COLUMNS_SQL, RECORDS_CTE

LANDING_ZONE_COMPACTION = f"""
WITH {RECORDS_CTE}
SELECT row_offset, object_key, count(*) OVER (PARTITION BY row_offset) AS copies, {SOURCE_COLUMNS_SQL}
FROM records WHERE row_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_offset ORDER BY landed_at DESC, object_key DESC) = 1
"""

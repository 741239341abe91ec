"""DuckDB SQL equivalent of the daily job."""

from spendloom.common_sql import (
    SOURCE_COLUMNS_SQL,
    RESUME_OFFSET_CTE,
    best_rows,
    typed_rows_sql,
)
from spendloom.jobs.load_sql import UNPROCESSED_CTE

DAILY_SPENDING_RUN = f"""
WITH {UNPROCESSED_CTE}, {RESUME_OFFSET_CTE},
arrivals AS (
    SELECT {SOURCE_COLUMNS_SQL} FROM unprocessed
    UNION ALL SELECT {SOURCE_COLUMNS_SQL} FROM source_records WHERE row_offset >= (SELECT resume_offset FROM resume))
{best_rows(f"SELECT * FROM published_spending UNION ALL {typed_rows_sql('arrivals')}")}
"""

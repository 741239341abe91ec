"""DuckDB SQL equivalents of the repair and retraction jobs."""

from spendloom.common_sql import (
    ROW_KEY_SQL,
    LISTED_FILES_CTE,
    RECORDS_CTE,
    best_rows,
    null_safe_equal_sql,
    typed_rows_sql,
)
from spendloom.plans.page_checks_sql import LANDED_PAGE_VALIDATION

LOST_LOAD_REPAIR = f"""
WITH {RECORDS_CTE}, {LISTED_FILES_CTE},
processed AS (SELECT * FROM records SEMI JOIN listed USING (object_key)),
offers AS ({typed_rows_sql("processed", "object_key")}),
stored AS (SELECT {ROW_KEY_SQL}, max(total_spending) AS spending FROM loaded_spending GROUP BY ALL),
lost AS MATERIALIZED (
    SELECT offers.* FROM offers LEFT JOIN stored ON {null_safe_equal_sql(ROW_KEY_SQL, "offers", "stored")}
    WHERE stored.year IS NULL OR coalesce(total_spending > spending, total_spending NOTNULL)),
origins AS (
    SELECT {ROW_KEY_SQL}, first(object_key ORDER BY total_spending DESC NULLS LAST, object_key) AS restored_from
    FROM lost GROUP BY ALL),
repaired AS ({best_rows("SELECT * FROM loaded_spending UNION ALL SELECT * EXCLUDE (object_key) FROM lost")})
SELECT repaired.*, restored_from FROM repaired LEFT JOIN origins ON {null_safe_equal_sql(ROW_KEY_SQL, "repaired", "origins")}
"""

BAD_PAGE_RETRACTION = f"""
WITH {RECORDS_CTE},
judged AS (SELECT records.*, verdict FROM records JOIN ({LANDED_PAGE_VALIDATION}) USING (object_key))
SELECT {ROW_KEY_SQL}, max(total_spending) AS old_spending, max(total_spending) FILTER (verdict = 'ok') AS new_spending,
       CASE WHEN NOT bool_or(verdict = 'ok') THEN 'removed'
            WHEN new_spending IS DISTINCT FROM old_spending THEN 'lowered' ELSE 'unchanged' END AS outcome
FROM ({typed_rows_sql("judged", "verdict")}) GROUP BY {ROW_KEY_SQL} HAVING bool_or(verdict != 'ok')
"""

"""DuckDB SQL equivalents of the snapshot compaction and upsert jobs."""

from spendloom.common_sql import (
    ROW_KEY_SQL,
    best_rows,
    null_safe_equal_sql,
    typed_rows_sql,
)

PUBLISHED_COMPACTION = best_rows("SELECT * FROM published_spending")

SNAPSHOT_UPSERT_CHANGES = f"""
WITH batch AS (SELECT {ROW_KEY_SQL}, max(total_spending) AS spending FROM ({typed_rows_sql("source_records")}) GROUP BY ALL),
stored AS (SELECT {ROW_KEY_SQL}, max(total_spending) AS spending FROM published_spending GROUP BY ALL)
SELECT batch.* EXCLUDE (spending), stored.spending AS old_spending, batch.spending AS batch_spending,
       greatest(stored.spending, batch.spending) AS new_spending,
       CASE WHEN stored.year IS NULL THEN 'inserted'
            WHEN batch.spending IS NOT DISTINCT FROM stored.spending THEN 'unchanged'
            WHEN stored.spending IS NULL OR batch.spending > stored.spending THEN 'raised'
            ELSE 'lower_rejected' END AS outcome
FROM batch LEFT JOIN stored ON {null_safe_equal_sql(ROW_KEY_SQL, "batch", "stored")}
"""

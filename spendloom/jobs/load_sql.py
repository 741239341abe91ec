"""DuckDB SQL equivalents of the load jobs."""

from spendloom.common_sql import (
    ROW_KEY_SQL,
    LISTED_FILES_CTE,
    RECORDS_CTE,
    best_rows,
    null_safe_equal_sql,
    typed_rows_sql,
)

UNPROCESSED_CTE = f"{RECORDS_CTE}, {LISTED_FILES_CTE}, unprocessed AS (SELECT * FROM records ANTI JOIN listed USING (object_key))"
_APPENDED_ROWS_SQL = (
    f"SELECT * FROM published_spending UNION ALL {typed_rows_sql('unprocessed')}"
)

SPENDING_INCREMENTAL_LOAD = f"WITH {UNPROCESSED_CTE} {best_rows(_APPENDED_ROWS_SQL)}"
SPENDING_FIRST_LOAD = f"WITH {RECORDS_CTE} {best_rows(typed_rows_sql('records'))}"
SPENDING_APPEND_LOAD = f"WITH {UNPROCESSED_CTE} {_APPENDED_ROWS_SQL}"

SPENDING_LOAD_CHANGES = f"""
WITH {UNPROCESSED_CTE},
earlier AS ({best_rows("SELECT * FROM published_spending")}),
changed AS ({best_rows(_APPENDED_ROWS_SQL)} EXCEPT SELECT * FROM earlier)
SELECT changed.*, if(earlier.year IS NULL, 'inserted', 'updated') AS change, earlier.total_spending AS previous_spending
FROM changed LEFT JOIN earlier ON {null_safe_equal_sql(ROW_KEY_SQL, "changed", "earlier")}
"""

"""DuckDB SQL for the reshaping reports."""

from spendloom.common_sql import (
    EXPONENT_PATTERN,
    ROW_KEY_SQL,
    NUMBER_PATTERN,
    PRODUCT_KEY_SQL,
    RECORDS_CTE,
    trim_sql,
    typed_rows_sql,
)
from spendloom.schema import BASE_FIELDS, METRICS, YEARS

UNPIVOT_YEARS = " UNION ALL ".join(
    f"""SELECT row_offset, {", ".join(field.cell for field in BASE_FIELDS)},
               {", ".join(f"{metric.cell}_{year} AS {metric.cell}" for metric in METRICS)}, '{year}' AS year
        FROM source_records""" for year in YEARS
)

TYPED_LONG_ROWS = typed_rows_sql("source_records", "row_offset")

UNPIVOT_DISCOVERED_YEARS = f"""
WITH {RECORDS_CTE},
years AS (
    SELECT DISTINCT object_key, record_index, right(field, 4) AS year
    FROM (SELECT object_key, record_index, unnest(json_keys(record)) AS field FROM records)
    WHERE regexp_full_match(field, '({"|".join(metric.source for metric in METRICS)})_[0-9]{{4}}'))
SELECT object_key, record_index, year, brnd_name, gnrc_name, mftr_name,
       {", ".join(f"record ->> ('{metric.source}_' || year) AS {metric.cell}" for metric in METRICS)}
FROM records JOIN years USING (object_key, record_index)
"""

_PIVOT_COLUMNS = ", ".join(
    f"max({metric}) FILTER (year = '{year}') AS {metric}_{year}"
    for year in YEARS
    for metric in ("total_spending", "total_claims")
)
PIVOT_TO_WIDE = f"""
WITH kept AS (
    SELECT * FROM published_spending
    QUALIFY row_number() OVER (PARTITION BY {ROW_KEY_SQL}
                               ORDER BY total_spending DESC NULLS LAST, total_claims DESC NULLS LAST) = 1)
SELECT {PRODUCT_KEY_SQL}, {_PIVOT_COLUMNS} FROM kept GROUP BY {PRODUCT_KEY_SQL}
"""


def _decimal_cast_sql(column: str, scale: int) -> str:
    text = trim_sql(column)
    return f"if(regexp_full_match({text}, '{NUMBER_PATTERN}{EXPONENT_PATTERN}'), try_cast({text} AS decimal(20, {scale})), NULL)"


_DECIMAL_ROWS = " UNION ALL ".join(
    f"""SELECT brnd_name AS brand_name, gnrc_name AS generic_name, mftr_name AS manufacturer_name, '{year}' AS year,
               {_decimal_cast_sql(f"tot_spndng_{year}", 2)} AS total_spending,
               {_decimal_cast_sql(f"tot_dsg_unts_{year}", 3)} AS total_dosage_units
        FROM source_records"""
    for year in YEARS
)
EXACT_DECIMAL_SNAPSHOT = f"""
SELECT * FROM ({_DECIMAL_ROWS})
QUALIFY row_number() OVER (PARTITION BY {ROW_KEY_SQL}
                           ORDER BY total_spending DESC NULLS LAST, total_dosage_units DESC NULLS LAST) = 1
"""

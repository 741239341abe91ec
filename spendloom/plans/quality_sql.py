"""DuckDB SQL for the data quality reports."""

from spendloom.common_sql import (
    DRUG_KEY_SQL,
    ROW_KEY_SQL,
    cast_sql,
    trim_sql,
    typed_rows_sql,
)
from spendloom.schema import (
    GROWTH_FIELDS,
    METRICS,
    PUBLISHED_COLUMNS,
    PUBLISHED_TYPES,
    YEARS,
)

_TYPES = {field.cell: field.type for field in GROWTH_FIELDS}
_TYPES |= {f"{metric.cell}_{year}": metric.type for metric in METRICS for year in YEARS}

CAST_LOSS_REPORT = rf"""
WITH types AS (SELECT unnest({list(_TYPES)}) AS column_name, unnest({list(_TYPES.values())}) AS type),
cells AS (SELECT unnest({list(_TYPES)}) AS column_name, unnest([{", ".join(_TYPES)}]) AS cell FROM source_records),
fates AS (
    SELECT column_name,
           CASE WHEN cell IS NULL THEN 'null'
                WHEN {trim_sql("cell")} = '' THEN 'blank'
                WHEN type = 'float' AND {cast_sql("cell", "float")} IS NULL THEN 'lost'
                WHEN type = 'int' AND {cast_sql("cell", "int")} IS NULL THEN 'lost'
                WHEN type = 'boolean' AND {cast_sql("cell", "boolean")} IS NULL THEN 'lost'
                WHEN type = 'int' AND regexp_matches(cell, '\.[0-9]*[1-9]') THEN 'truncated'
                ELSE 'kept' END AS fate
    FROM cells JOIN types USING (column_name))
SELECT column_name, count(*) FILTER (fate = 'null') AS null_cells, count(*) FILTER (fate = 'blank') AS blank_cells,
       count(*) FILTER (fate = 'lost') AS lost_cells, count(*) FILTER (fate = 'truncated') AS truncated_cells,
       count(*) FILTER (fate = 'kept') AS kept_cells
FROM types LEFT JOIN fates USING (column_name) GROUP BY column_name
"""

DUPLICATE_KEY_AUDIT = f"""
WITH placed AS (
    SELECT *, if(isfinite(total_spending), total_spending, NULL) AS spending,
           row_number() OVER (PARTITION BY {ROW_KEY_SQL} ORDER BY spending DESC NULLS LAST) AS place
    FROM published_spending)
SELECT {ROW_KEY_SQL}, count(*) AS row_count, count(DISTINCT ({", ".join(PUBLISHED_COLUMNS)})) AS distinct_rows,
       min(spending) AS lowest_spending, max(spending) AS highest_spending,
       sum(spending::double * (place > 1)::int) AS excess_spending
FROM placed GROUP BY {ROW_KEY_SQL} HAVING count(*) > 1
"""

OVERALL_RECONCILIATION = f"""
WITH kept AS (
    SELECT {ROW_KEY_SQL}, max(total_spending)::double AS spending, manufacturer_name IS DISTINCT FROM 'Overall' AS is_detail
    FROM published_spending WHERE isfinite(total_spending) GROUP BY {ROW_KEY_SQL})
SELECT {DRUG_KEY_SQL}, year, max(spending) FILTER (NOT is_detail) AS overall_spending,
       sum(spending) FILTER (is_detail) AS detail_spending, count(*) FILTER (is_detail) AS detail_rows,
       CASE WHEN overall_spending IS NULL THEN 'no_overall'
            WHEN detail_spending IS NULL THEN 'no_detail'
            WHEN abs(overall_spending - detail_spending) <= 1 + 0.001 * abs(overall_spending) THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM kept GROUP BY {DRUG_KEY_SQL}, year
"""

DERIVED_FIGURES_CHECK = f"""
WITH yearly AS MATERIALIZED ({typed_rows_sql("source_records", "row_offset")}),
priced AS (
    SELECT *, avg_spend_per_dosage_unit::double AS price FROM yearly WHERE isfinite(price) AND price > 0),
checks AS (
    SELECT row_offset, 'avg_spnd_per_clm_' || year AS column_name, avg_spend_per_claim::double AS stated_value,
           total_spending::double / total_claims AS computed_value
    FROM yearly WHERE isfinite(total_spending) AND total_claims > 0
    UNION ALL
    SELECT row_offset, 'avg_spnd_per_bene_' || year, avg_spend_per_beneficiary,
           total_spending::double / total_beneficiaries
    FROM yearly WHERE isfinite(total_spending) AND total_beneficiaries > 0
    UNION ALL
    SELECT row_offset, 'chg_avg_spnd_per_dsg_unt_21_22', late.change_avg_spend_per_dosage_unit_21_22,
           late.price / early.price - 1
    FROM priced AS early JOIN priced AS late USING (row_offset) WHERE early.year = '2021' AND late.year = '2022'
    UNION ALL
    SELECT row_offset, 'cagr_avg_spnd_per_dsg_unt_18_22', late.cagr_avg_spend_per_dosage_unit_18_22,
           pow(late.price / early.price, 0.25) - 1
    FROM priced AS early JOIN priced AS late USING (row_offset) WHERE early.year = '2018' AND late.year = '2022')
SELECT * FROM checks
WHERE isfinite(stated_value) AND abs(stated_value - computed_value) > 0.005 + 0.01 * abs(computed_value)
"""

PUBLISHED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT year, '{name}' AS column_name, count(*) - count({name}) AS null_count,
               count({name}) - count(number) AS nonfinite_count, count(number) AS finite_count,
               count(DISTINCT number) AS distinct_count, count(*) FILTER (number < 0) AS negative_count,
               min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
        FROM (SELECT *, if(isfinite({name}::double), {name}::double, NULL) AS number FROM published_spending)
        GROUP BY year"""
    for name, type_ in PUBLISHED_TYPES.items()
    if type_ in ("float", "int")
)

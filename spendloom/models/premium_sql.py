"""DuckDB SQL for manufacturer price premiums, with the ten iterations unrolled as CTEs."""

from spendloom.common_sql import DRUG_KEY_SQL, DEDUPED_PRICES_CTE, null_safe_equal_sql

_ITERATION_CTES = ",".join(f"""
effects_{iteration + 1} AS MATERIALIZED (
    SELECT manufacturer_name, count(*) AS row_count, sum(residual) / (count(*) + 1) AS effect
    FROM (SELECT prices.manufacturer_name,
                 ln(price) - avg(ln(price) - effect) OVER (PARTITION BY {DRUG_KEY_SQL}, year) AS residual
          FROM prices JOIN effects_{iteration} AS known ON {null_safe_equal_sql("manufacturer_name", "prices", "known")})
    GROUP BY manufacturer_name)""" for iteration in range(10))

MANUFACTURER_PRICE_PREMIUM = f"""
WITH {DEDUPED_PRICES_CTE}, effects_0 AS (SELECT DISTINCT manufacturer_name, 0::double AS effect FROM prices), {_ITERATION_CTES}
SELECT manufacturer_name, row_count, exp(effect) AS premium FROM effects_10
"""

"""The spending reports in DuckDB SQL."""

from spendloom.common_sql import DRUG_KEY_SQL, DEDUPED_SPENDING_CTE, null_safe_equal_sql

_DRUG_YEARS = f"{DEDUPED_SPENDING_CTE}, drug_years AS (SELECT {DRUG_KEY_SQL}, year, sum(spending) AS spending FROM kept GROUP BY ALL)"

SPENDING_ROLLUP = f"""
WITH {DEDUPED_SPENDING_CTE}
SELECT ['manufacturer_year', 'manufacturer', 'year', 'all'][grouping(manufacturer_name, year) + 1] AS grain,
       manufacturer_name, year, sum(spending) AS spending, sum(total_claims)::bigint AS claims,
       count(DISTINCT ({DRUG_KEY_SQL})) AS drug_count
FROM kept GROUP BY CUBE (manufacturer_name, year) HAVING count(*) > 0
"""

TOP_DRUGS_BY_YEAR = f"""
WITH {_DRUG_YEARS}
SELECT year, (row_number() OVER by_spending)::int AS spending_rank, {DRUG_KEY_SQL}, spending,
       spending / nullif(sum(spending) OVER (PARTITION BY year), 0) AS year_share
FROM drug_years
WINDOW by_spending AS (PARTITION BY year ORDER BY spending DESC, brand_name NULLS FIRST, generic_name NULLS FIRST)
QUALIFY spending_rank <= 25
"""

DRUG_YEARLY_GROWTH = f"""
WITH {_DRUG_YEARS}
SELECT this.*, prior.spending AS previous_spending,
       if(prior.spending > 0, this.spending / prior.spending, NULL) AS growth_factor,
       sum(this.spending) OVER (PARTITION BY this.brand_name, this.generic_name ORDER BY this.year) AS running_spending
FROM drug_years AS this
LEFT JOIN drug_years AS prior ON {null_safe_equal_sql(DRUG_KEY_SQL, "this", "prior")} AND prior.year::int = this.year::int - 1
"""

SPENDING_PARETO = f"""
WITH {DEDUPED_SPENDING_CTE},
drugs AS (SELECT {DRUG_KEY_SQL}, sum(spending) AS spending FROM kept GROUP BY ALL HAVING sum(spending) > 0),
ranked AS (
    SELECT *, rank() OVER costliest AS spending_rank, sum(spending) OVER () AS everything,
           sum(spending) OVER costliest AS through,
           coalesce(sum(spending) OVER (costliest GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM drugs WINDOW costliest AS (ORDER BY spending DESC))
SELECT {DRUG_KEY_SQL}, spending, spending_rank, through / everything AS cumulative_share,
       CASE WHEN above < 0.8 * everything THEN 'A' WHEN above < 0.95 * everything THEN 'B' ELSE 'C' END AS tier
FROM ranked
"""

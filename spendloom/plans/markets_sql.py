"""DuckDB reference queries for the competition reports."""

from spendloom.common_sql import METRICS_CTE, DEDUPED_SPENDING_CTE

MARKET_CONCENTRATION = f"""
WITH {DEDUPED_SPENDING_CTE},
sellers AS (
    SELECT generic_name, year, manufacturer_name, sum(spending) AS amount FROM kept WHERE spending > 0 GROUP BY ALL),
shares AS (SELECT *, amount / sum(amount) OVER (PARTITION BY generic_name, year) AS share FROM sellers)
SELECT generic_name, year, sum(amount) AS spending, count(*) AS manufacturer_count, 10000 * sum(share * share) AS hhi,
       first(manufacturer_name ORDER BY amount DESC, manufacturer_name NULLS FIRST) AS leader_name,
       max(share) AS leader_share
FROM shares GROUP BY ALL
"""

MARKET_ENTRIES_EXITS = f"""
WITH {METRICS_CTE},
sold AS (SELECT DISTINCT generic_name, manufacturer_name, year FROM figures WHERE total_spending > 0),
islands AS (
    SELECT *, year::int - row_number() OVER (PARTITION BY generic_name, manufacturer_name ORDER BY year) AS island
    FROM sold)
SELECT generic_name, manufacturer_name, min(year) AS first_year, max(year) AS last_year,
       first_year > '2018' AS is_entry, last_year < '2022' AS is_exit,
       row_number() OVER (PARTITION BY generic_name, manufacturer_name ORDER BY island) > 1 AS is_return
FROM islands GROUP BY generic_name, manufacturer_name, island
"""

MANUFACTURER_OVERLAP = f"""
WITH {METRICS_CTE},
portfolios AS (
    SELECT manufacturer_name, generic_name, count(*) OVER (PARTITION BY manufacturer_name) AS size
    FROM figures WHERE total_spending > 0 AND manufacturer_name != '' AND generic_name != ''
    GROUP BY manufacturer_name, generic_name)
SELECT a.manufacturer_name AS manufacturer_a, b.manufacturer_name AS manufacturer_b, count(*) AS shared_generics,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM portfolios AS a JOIN portfolios AS b USING (generic_name) WHERE a.manufacturer_name < b.manufacturer_name
GROUP BY a.manufacturer_name, b.manufacturer_name, a.size, b.size HAVING count(*) >= 3
"""

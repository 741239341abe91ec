"""DuckDB SQL for the price reports."""

from spendloom.common_sql import (
    DRUG_KEY_SQL,
    DEDUPED_PRICES_CTE,
    ROW_KEY_SQL,
    PRODUCT_KEY_SQL,
    null_safe_equal_sql,
)

_PAIRS = f"""{DEDUPED_PRICES_CTE},
pairs AS (
    SELECT coalesce(this.manufacturer_name, prior.manufacturer_name) AS manufacturer_name,
           coalesce(this.year, (prior.year::int + 1)::varchar) AS year,
           if(this.brand_name = this.generic_name, 'unbranded', 'branded') AS segment,
           this.spending, this.units, this.price,
           prior.spending AS old_spending, prior.units AS old_units, prior.price AS old_price
    FROM prices AS this
    FULL JOIN prices AS prior ON {null_safe_equal_sql(PRODUCT_KEY_SQL, "this", "prior")} AND this.year::int = prior.year::int + 1)"""

PRICE_VOLUME_SPLIT = f"""
WITH {_PAIRS}
SELECT manufacturer_name, year,
       coalesce(sum((price - old_price) * units), 0) AS price_effect,
       coalesce(sum((units - old_units) * old_price), 0) AS volume_effect,
       coalesce(sum(spending) FILTER (old_spending IS NULL), 0) AS entry_effect,
       coalesce(-sum(old_spending) FILTER (spending IS NULL), 0) AS exit_effect
FROM pairs WHERE year BETWEEN '2019' AND '2022' GROUP BY ALL
"""

CHAINED_PRICE_INDEX = f"""
WITH {_PAIRS},
cells AS (SELECT unnest(['branded', 'unbranded']) AS segment, range::varchar AS year FROM range(2018, 2023)),
links AS (
    SELECT segment, year, count(price) AS matched_products, sum(price * old_units) / sum(old_spending) AS link
    FROM cells LEFT JOIN (SELECT * FROM pairs WHERE price * old_price > 0) USING (segment, year) GROUP BY ALL)
SELECT *,
       if(count(link) OVER so_far = year::int - 2018, 100 * coalesce(product(link) OVER so_far, 1), NULL) AS price_index
FROM links WINDOW so_far AS (PARTITION BY segment ORDER BY year)
"""

SUSTAINED_PRICE_RISES = f"""
WITH {DEDUPED_PRICES_CTE},
rises AS (
    SELECT *, lag(year) OVER by_year AS old_year, lag(price) OVER by_year AS old_price FROM prices
    WINDOW by_year AS (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY year)
    QUALIFY old_year::int = year::int - 1 AND price > 1.08::double * old_price),
islands AS (SELECT *, year::int - row_number() OVER (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY year) AS island FROM rises),
based AS (SELECT *, first(old_price) OVER (PARTITION BY {PRODUCT_KEY_SQL}, island ORDER BY year) AS base_price FROM islands)
SELECT {PRODUCT_KEY_SQL}, min(old_year) AS base_year, max(year) AS last_year, arg_max(price, year) / base_price AS price_factor,
       sum(units * (price - base_price)) AS extra_spending
FROM based GROUP BY {PRODUCT_KEY_SQL}, island, base_price HAVING count(*) >= 2
"""

BRAND_GENERIC_SAVINGS = f"""
WITH {DEDUPED_PRICES_CTE},
named AS (SELECT * FROM prices WHERE brand_name != '' AND generic_name != ''),
unbranded AS (
    SELECT generic_name, year, sum(spending) / sum(units) AS unbranded_price
    FROM named WHERE brand_name = generic_name GROUP BY ALL)
SELECT generic_name, year, unbranded_price, sum(spending) AS branded_spending,
       sum(greatest(spending - units * unbranded_price, 0)) AS possible_saving
FROM named JOIN unbranded USING (generic_name, year) WHERE brand_name != generic_name GROUP BY ALL
"""

UNIT_PRICE_OUTLIERS = f"""
WITH {DEDUPED_PRICES_CTE}
SELECT {ROW_KEY_SQL}, price, median(price) OVER peers AS median_price, count(*) OVER peers AS peer_count,
       if(price > median_price, 'high', 'low') AS direction
FROM prices WHERE brand_name != '' AND generic_name != '' WINDOW peers AS (PARTITION BY {DRUG_KEY_SQL}, year)
QUALIFY peer_count >= 5 AND (price > 4 * median_price OR price < median_price / 4)
"""

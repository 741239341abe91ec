"""DuckDB reference queries for the name matching reports."""

from spendloom.common_sql import DRUG_KEY_SQL, PRODUCT_KEY_SQL


def _fold(name: str) -> str:
    return rf"regexp_replace(lower({name}), '[^\p{{L}}\p{{Nd}}]', '', 'g')"


PRODUCT_NAME_VARIANTS = f"""
WITH products AS (
    SELECT {PRODUCT_KEY_SQL}, count(*) AS row_count, [{", ".join(map(_fold, PRODUCT_KEY_SQL.split(", ")))}] AS folds
    FROM published_spending GROUP BY {PRODUCT_KEY_SQL})
SELECT {PRODUCT_KEY_SQL}, row_count, count(*) OVER (PARTITION BY folds) AS variant_count,
       first(brand_name) OVER most_used AS canonical_brand, first(generic_name) OVER most_used AS canonical_generic,
       first(manufacturer_name) OVER most_used AS canonical_manufacturer
FROM products WHERE folds[1] != '' AND folds[2] != '' AND folds[3] != ''
WINDOW most_used AS (PARTITION BY folds ORDER BY row_count DESC, {PRODUCT_KEY_SQL}) QUALIFY variant_count > 1
"""

# DuckDB's built-in levenshtein counts bytes, so single edits are checked explicitly by code point.
MANUFACTURER_NAME_CLUSTERS = f"""
WITH RECURSIVE spellings AS (
    SELECT manufacturer_name, count(*) AS row_count, {_fold("manufacturer_name")} AS fold
    FROM published_spending WHERE manufacturer_name != 'Overall' GROUP BY manufacturer_name HAVING fold != ''),
long_folds AS (
    SELECT DISTINCT fold, [left(fold, i) || substr(fold, i + 2) FOR i IN range(length(fold))] AS rests
    FROM spellings WHERE length(fold) >= 8),
links AS MATERIALIZED (
    SELECT a.fold AS one, b.fold AS other FROM long_folds AS a JOIN long_folds AS b
    ON list_contains(a.rests, b.fold) OR list_contains(b.rests, a.fold)
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.rests, b.rests)])),
reach AS (
    SELECT fold, fold AS reached FROM spellings UNION SELECT fold, other FROM reach JOIN links ON reached = one),
clusters AS (SELECT fold, min(reached) AS lowest FROM reach GROUP BY fold)
SELECT manufacturer_name, row_count,
       first(manufacturer_name) OVER (PARTITION BY lowest ORDER BY row_count DESC, manufacturer_name) AS canonical_name,
       count(*) OVER (PARTITION BY lowest) AS cluster_size
FROM spellings JOIN clusters USING (fold)
"""

DRUG_FAMILIES = f"""
WITH RECURSIVE drugs AS (
    SELECT * FROM (SELECT {DRUG_KEY_SQL} FROM published_spending UNION SELECT brnd_name, gnrc_name FROM source_records)
    WHERE brand_name != '' AND generic_name != ''),
links AS (
    SELECT DISTINCT a.generic_name AS one, b.generic_name AS other FROM drugs AS a JOIN drugs AS b USING (brand_name)),
reach AS (
    SELECT generic_name, generic_name AS reached FROM drugs
    UNION SELECT generic_name, other FROM reach JOIN links ON reached = one)
SELECT {DRUG_KEY_SQL}, family_name, count(*) OVER (PARTITION BY family_name) AS family_size
FROM drugs JOIN (SELECT generic_name, min(reached) AS family_name FROM reach GROUP BY ALL) USING (generic_name)
"""

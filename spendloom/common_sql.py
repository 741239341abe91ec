"""Shared CTEs for the ``*_sql`` modules, which define the DuckDB reference queries used in tests."""

from spendloom.schema import (
    BASE_FIELDS,
    CELLS,
    METRICS,
    PRODUCT_YEAR,
    PUBLISHED_COLUMNS,
    SOURCE_FIELD_NAMES,
    YEARS,
)

DRUG_KEY_SQL = "brand_name, generic_name"
PRODUCT_KEY_SQL = f"{DRUG_KEY_SQL}, manufacturer_name"
ROW_KEY_SQL = f"{PRODUCT_KEY_SQL}, year"
SOURCE_COLUMNS_SQL = ", ".join(CELLS)
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
EXPONENT_PATTERN = "([eE][+-]?[0-9]+)?"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"


def cast_sql(expr: str, target_type: str) -> str:
    """Build SQL that casts a string expression to a type in the published schema."""
    trimmed = trim_sql(expr)
    return {
        "string": expr,
        "float": f"""CASE WHEN regexp_full_match({trimmed}, '{NUMBER_PATTERN}{EXPONENT_PATTERN}|[+-]?(NaN|Infinity)')
                     THEN try_cast({trimmed} AS float) END""",
        "int": rf"""CASE WHEN regexp_full_match({trimmed}, '{NUMBER_PATTERN}')
                    THEN try_cast(regexp_replace({trimmed}, '^([+-]?)([0-9]*).*', '\10\2') AS int) END""",
        "boolean": f"""CASE WHEN lower({trimmed}) IN ('t', 'true', 'y', 'yes', '1') THEN true
                       WHEN lower({trimmed}) IN ('f', 'false', 'n', 'no', '0') THEN false END""",
    }[target_type]


def typed_rows_sql(relation: str, *passthrough_cols: str) -> str:
    """Build SQL that unpivots wide records into typed rows, one per record and year."""
    base_cols = [
        *passthrough_cols,
        *(
            f"{cast_sql(field.cell, field.type)} AS {field.published}"
            for field in BASE_FIELDS
        ),
    ]

    def select_year(year: str) -> str:
        metric_cols = [
            f"{cast_sql(f'{metric.cell}_{year}', metric.type)} AS {metric.published}"
            for metric in METRICS
        ]
        return f"SELECT {', '.join(base_cols + metric_cols)}, '{year}' AS year FROM {relation}"

    return " UNION ALL ".join(map(select_year, YEARS))


def best_rows(query: str, *extra_cols: str) -> str:
    """Build SQL that keeps the row with the highest spending per key, using the other columns as tie-breakers."""
    order_cols = [
        "total_spending",
        *(name for name in PUBLISHED_COLUMNS if name not in PRODUCT_YEAR),
    ]
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_cols)
    return f"""SELECT {", ".join(["*", *extra_cols])} FROM ({query})
               QUALIFY row_number() OVER (PARTITION BY {ROW_KEY_SQL} ORDER BY {order_by}) = 1"""


def _listed_keys_sql(table: str, json_col: str, array_path: str) -> str:
    return f"""SELECT DISTINCT * EXCLUDE (entry, {json_col}),
                      regexp_replace(entry ->> '$', '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/', '') AS object_key
               FROM (SELECT *, unnest(json_extract(if(json_valid({json_col}), {json_col}, NULL), '{array_path}[*]')) AS entry
                     FROM {table})
               WHERE json_type(entry) = 'VARCHAR'"""


LISTED_FILES_CTE = (
    f"listed AS ({_listed_keys_sql('manifest_versions', 'body', '$.processed_files')})"
)
REPORTED_FILES_CTE = f"reported AS ({_listed_keys_sql('run_outputs', 'printed', '$')})"

PAGES_CTE = r"""pages AS (
    SELECT * EXCLUDE (name, items),
           try_cast(name.low AS bigint) AS start_offset, try_cast(name.high AS bigint) AS end_offset,
           if(name.day LIKE '\_0000%' ESCAPE '\', NULL, try_cast(name.day[2:] AS date)) AS name_date,
           if(len(list_filter(items, lambda item: json_type(item) != 'OBJECT')) = 0, items, NULL) AS objects,
           len(objects) AS record_count
    FROM (SELECT *,
                 regexp_extract(object_key,
                                '/spending_data_([0-9]{1,18})_([0-9]{1,18})(_[0-9]{4}-[0-9]{2}-[0-9]{2})?\.json$',
                                ['low', 'high', 'day']) AS name,
                 CASE WHEN NOT json_valid(body) THEN NULL
                      WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
          FROM landed_files WHERE regexp_full_match(object_key, 'drugs/spending_data/[^/]*\.json')))"""

RECORDS_CTE = f"""{PAGES_CTE},
records AS MATERIALIZED (
    SELECT object_key, landed_at, record, record_index, start_offset + record_index AS row_offset,
           {", ".join(f"record ->> '{name}' AS {name.lower()}" for name in SOURCE_FIELD_NAMES)}
    FROM (SELECT object_key, landed_at, start_offset, unnest(objects) AS record,
                 unnest(range(record_count))::int AS record_index FROM pages))"""

RESUME_OFFSET_CTE = """resume AS (
    SELECT greatest(0, max(claimed)) AS resume_offset, count(*) AS files_seen,
           count(*) - count(claimed) AS files_skipped
    FROM (SELECT split_part(split_part(split_part(object_key, '/', -1), '_', 4), '.', 1) AS field,
                 if(regexp_full_match(field, ' *[+-]?[0-9]+ *'), try_cast(field AS bigint), NULL) AS claimed
          FROM landed_files WHERE starts_with(object_key, 'drugs/spending_data/spending_data_')))"""

METRICS_CTE = """figures AS (
    SELECT * FROM published_spending WHERE isfinite(total_spending) AND manufacturer_name IS DISTINCT FROM 'Overall')"""

DEDUPED_SPENDING_CTE = f"""{METRICS_CTE},
kept AS (
    SELECT {ROW_KEY_SQL}, total_spending, total_spending::double AS spending, total_claims FROM figures
    QUALIFY row_number() OVER (PARTITION BY {ROW_KEY_SQL} ORDER BY total_spending DESC, total_claims DESC NULLS LAST) = 1)"""

DEDUPED_PRICES_CTE = f"""{METRICS_CTE},
prices AS (
    SELECT {ROW_KEY_SQL}, total_spending::double AS spending, total_dosage_units::bigint AS units, spending / units AS price
    FROM figures WHERE total_spending > 0 AND total_dosage_units > 0
    QUALIFY row_number() OVER (PARTITION BY {ROW_KEY_SQL} ORDER BY total_spending DESC, total_dosage_units DESC) = 1)"""


def null_safe_equal_sql(join_keys: str, left: str, right: str) -> str:
    """Build a null-safe equality join condition."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in join_keys.split(", ")
    )


def landed_pages_sql(offsets_query: str) -> str:
    """Build SQL that lists the expected page files for a query returning ``start_offset`` and ``row_offset``."""
    return f"""SELECT 'spending_data_' || start_offset || '_' || (max(row_offset) + 1) || '_2025-09-01.json'
                          AS file_name,
                      start_offset, max(row_offset) + 1 AS end_offset, count(*) AS record_count
               FROM ({offsets_query}) GROUP BY start_offset"""

"""Compare every query expressible in SQL with DuckDB, on generated tables and hand-built edge-case tables."""

import importlib
import pkgutil

import pytest

import spendloom
from spendloom.catalog import QUERIES
from tests.comparing import assert_matches_sql, duckdb_over


def _collect_sql_statements() -> dict[str, str]:
    """Map each query to its reference SQL, the matching uppercase constant in one of the ``*_sql`` modules."""
    module_names = [
        module.name
        for module in pkgutil.walk_packages(spendloom.__path__, "spendloom.")
    ]
    modules = [
        importlib.import_module(name) for name in module_names if name.endswith("_sql")
    ]
    return {
        name: sql
        for name in QUERIES
        for module in modules
        if (sql := getattr(module, name.upper(), None))
    }


STATEMENTS = _collect_sql_statements()
# Queries whose plan depends on the size of a group or a join side.
SIZE_DEPENDENT = [
    "bad_page_retraction",
    "brand_generic_savings",
    "drug_families",
    "duplicate_pages",
    "landing_gap_backfill",
    "lost_load_audit",
    "lost_load_repair",
    "manufacturer_name_clusters",
    "manufacturer_overlap",
    "manufacturer_price_premium",
    "product_name_variants",
    "snapshot_history",
    "source_revision_check",
    "spending_incremental_load",
    "spending_pareto",
    "stream_manufacturer_totals",
    "unit_price_outliers",
]


def test_only_approximate_and_implementation_defined_queries_lack_sql():
    assert set(QUERIES) - set(STATEMENTS) == {
        "approx_distinct_drugs",
        "approx_frequent_words",
        "approx_price_quantiles",
        "beneficiary_imputation",
        "outlier_flag_model",
        "price_path_clusters",
        "spending_forecast",
        "spending_star_schema",
        "suspicious_record_scores",
        "warehouse_models_build",
    }


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_generated_tables(spark, generated_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, generated_tables),
        STATEMENTS[name],
        duckdb_over(generated_tables),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, many_tasks, odd_tables, name):
    result_df = QUERIES[name](spark, odd_tables)
    assert assert_matches_sql(result_df, STATEMENTS[name], duckdb_over(odd_tables)) > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_large_table_plans(spark, as_if_huge, odd_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), STATEMENTS[name], duckdb_over(odd_tables)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_tables, name):
    result_df = QUERIES[name](spark, empty_tables)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], duckdb_over(empty_tables))
    elif name == "warehouse_models_build":
        assert {
            row["row_count"] for row in result_df.filter("layer = 'star'").collect()
        } == {0}
    else:
        assert result_df.collect() == []

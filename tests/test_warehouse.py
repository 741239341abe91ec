"""Tests for the star schema and the warehouse build."""

import pytest

from spendloom.common_sql import DEDUPED_SPENDING_CTE, ROW_KEY_SQL
from spendloom.jobs import star, warehouse
from spendloom.plans import markets_sql, prices_sql, quality_sql, spending_sql
from tests.comparing import assert_matches_sql, assert_same_rows, duckdb_over
from tests.samples import frame, published

MART_SQL = {
    "dashboard_totals": spending_sql.SPENDING_ROLLUP,
    "drug_trends": spending_sql.DRUG_YEARLY_GROWTH,
    "top_drugs": spending_sql.TOP_DRUGS_BY_YEAR,
    "market_concentration": markets_sql.MARKET_CONCENTRATION,
    "spending_bridge": prices_sql.PRICE_VOLUME_SPLIT,
    "price_index": prices_sql.CHAINED_PRICE_INDEX,
    "substitution_savings": prices_sql.BRAND_GENERIC_SAVINGS,
    "total_reconciliation": quality_sql.OVERALL_RECONCILIATION,
}


def test_fact_surrogate_keys_resolve_to_natural_keys(
    spark, many_tasks, odd_tables, tmp_path
):
    facts_df = star.spending_star_schema(spark, odd_tables, str(tmp_path))

    expected_sql = (
        f"WITH {DEDUPED_SPENDING_CTE} SELECT {ROW_KEY_SQL}, total_spending FROM kept"
    )
    assert_matches_sql(
        facts_df.drop("drug_id", "manufacturer_id"),
        expected_sql,
        duckdb_over(odd_tables),
    )
    for columns in (
        ["drug_id", "brand_name", "generic_name"],
        ["manufacturer_id", "manufacturer_name"],
    ):
        key_pairs = set(facts_df.select(columns).collect())
        assert (
            len(key_pairs)
            == len({row[0] for row in key_pairs} - {None})
            == len({row[1:] for row in key_pairs})
        )
    stored_df = spark.read.parquet(f"{tmp_path}/*/spending_facts")
    assert stored_df.columns == ["drug_id", "manufacturer_id", "year", "total_spending"]
    assert_same_rows(star.spending_star_schema(spark, odd_tables), facts_df)


def test_detects_orphaned_foreign_keys(spark):
    drugs_df = spark.range(2).toDF("drug_id")
    manufacturers_df = spark.range(1).toDF("manufacturer_id")
    facts_df = frame(
        spark,
        "drug_id bigint, manufacturer_id bigint",
        [(0, 0), (1, 5), (7, 0), (7, 0)],
    )
    assert_same_rows(
        star.StarSchema(drugs_df, manufacturers_df, facts_df).dangling_ids(),
        [(7, None), (None, 5)],
    )


def test_marts_match_report_sql_on_full_table(spark, odd_tables, tmp_path):
    models_df = warehouse.warehouse_models_build(spark, odd_tables, str(tmp_path))
    row_counts = dict(models_df.select("model", "row_count").collect())
    target_table = warehouse.warehouse_table(spark, str(tmp_path))

    assert set(row_counts) == {*MART_SQL, "drugs", "manufacturers", "spending_facts"}
    for name, sql in MART_SQL.items():
        assert (
            assert_matches_sql(
                warehouse.read_model(target_table, name), sql, duckdb_over(odd_tables)
            )
            == row_counts[name]
        )


def test_failed_model_check_preserves_previous_build(spark, tmp_path):
    target_table = warehouse.warehouse_table(spark, str(tmp_path))
    marts = {
        "by_generic": warehouse.Mart(lambda staged: staged.products, ["generic_name"])
    }
    rows = [published("A", 1.0), published("B", 1.0)]
    valid_version = warehouse.build_warehouse(
        frame(spark, "published_spending", rows[:1]), target_table, marts
    )
    with pytest.raises(warehouse.ModelCheckError, match="repeated keys in by_generic"):
        warehouse.build_warehouse(
            frame(spark, "published_spending", rows), target_table, marts
        )
    assert target_table.latest() == valid_version
    assert warehouse.read_model(target_table, "spending_facts").count() == 1

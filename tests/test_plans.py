"""Check physical plan properties that matter at scale but do not show up in results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from spendloom.catalog import QUERIES
from spendloom.jobs.lake import Lake
from spendloom.operators.groups import SkewAwareGroups, with_window_aggregates
from spendloom.operators.joins import (
    BROADCAST_BYTES,
    JoinSide,
    key_hashes,
    lookup,
    split_by_hashes,
)
from spendloom.plans.page_checks import revised_cells
from spendloom.schema import PRODUCT
from spendloom.sources.archive import Archive
from spendloom.sources.paged import TableSource
from spendloom.sources.tables import read_table
from spendloom.workspace import cached
from tests.conftest import session_settings
from tests.samples import frame, landing_object, page, source

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def plan_of(spark, odd_tables, capsys):
    def explain_query(query):
        df = QUERIES[query](spark, odd_tables) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query, shuffles",
    [
        ("unpivot_years", 0),
        ("typed_long_rows", 0),
        ("landed_page_scan", 0),
        ("unpivot_discovered_years", 0),
        ("word_count", 1),
        ("pivot_to_wide", 1),
        ("exact_decimal_snapshot", 1),
        ("sustained_price_rises", 1),
        ("market_entries_exits", 1),
        ("approx_distinct_drugs", 1),
        ("price_volume_split", 2),
        ("drug_yearly_growth", 2),
        ("overall_reconciliation", 2),
        ("duplicate_key_audit", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    ["landed_file_listing", "resume_offset", "pending_files", "file_processing_lag"],
)
def test_file_metadata_reports_prune_body_column(plan_of, query):
    [read_schema] = re.findall(r"ReadSchema: struct<(object_key.*)>", plan_of(query))
    assert "body" not in read_schema


@pytest.mark.parametrize(
    "query", ["landed_page_scan", "unpivot_discovered_years", "source_revision_check"]
)
def test_each_page_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json(") == 1


def test_top_drugs_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 25, Partial", plan_of("top_drugs_by_year"))


def test_extract_offset_filter_is_pushed_down(spark, odd_tables, plan_of):
    plan = plan_of(
        TableSource(read_table(spark, odd_tables, "source_records")).pages(1000, 5000)
    )
    assert "GreaterThanOrEqual(row_offset,1000), LessThan(row_offset,5000)" in plan
    assert count_plan_nodes(plan, "Exchange") == 1


def test_merge_broadcasts_only_small_batches(spark, odd_tables, plan_of):
    df = read_table(spark, odd_tables, "published_spending")
    small_side = key_hashes(df, PRODUCT)
    for split_df in split_by_hashes(df, small_side, PRODUCT):
        assert (
            "Broadcast" in plan_of(split_df)
            and count_plan_nodes(plan_of(split_df), "Exchange") == 0
        )
    for split_df in split_by_hashes(
        df, JoinSide(small_side.rows, BROADCAST_BYTES + 1), PRODUCT
    ):
        assert "Broadcast" not in plan_of(split_df)


def test_archive_read_pushes_down_key_range_and_avoids_shuffle(
    spark, odd_tables, plan_of
):
    archive = Archive(read_table(spark, odd_tables, "landed_files"))
    plan = plan_of(archive.read(archive.listing().where("size_bytes = 2")))
    assert (
        "GreaterThanOrEqual(object_key," in plan
        and count_plan_nodes(plan, "Exchange") == 0
    )


def test_filtering_to_archived_objects_skips_folder_listing(
    spark, odd_tables, tmp_path, plan_of
):
    landing = Lake.over_landed_files(spark, odd_tables, str(tmp_path)).landing
    (tmp_path / landing.folder).mkdir(parents=True)
    assert "MapInArrow" in plan_of(landing.listing())
    assert "MapInArrow" not in plan_of(landing.listing().where("stored_name IS NULL"))


def test_rows_partitioned_by_group_are_not_reshuffled(spark, plan_of):
    df = spark.range(100).selectExpr("id % 7 AS key", "id")
    with cached(SkewAwareGroups.of(df, ["key"]).lay_out_ordinary(df)) as partitioned_df:
        joined_df = lookup(
            partitioned_df, spark.range(5).selectExpr("id", "1 AS value"), ["id"]
        )
        totals_df = with_window_aggregates(
            joined_df, ["key"], {"total": F.sum("value")}
        )
        totals_df.collect()
        plan_above_cache = plan_of(totals_df).partition("InMemoryTableScan")[0]
    assert "Window" in plan_above_cache and not re.search(
        "Exchange|Sort", plan_above_cache
    )


def test_manifest_file_lists_are_never_broadcast(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        plan = plan_of("manifest_regressions")
    assert count_plan_nodes(plan, "SortMergeJoin") == 2 and not re.search(
        r"BroadcastExchange\nInput.*files", plan
    )


def test_skewed_offsets_are_detected_regardless_of_filename_range(
    spark, as_if_huge, plan_of
):
    duplicates = [
        landing_object(f"spending_data_7_0_2025-03-0{day}.json", page(*source([7])))
        for day in range(1, 6)
    ]
    revised_df = revised_cells(
        frame(spark, "landed_files", duplicates),
        frame(spark, "source_records", source([7])),
    )
    assert count_plan_nodes(plan_of(revised_df), "BroadcastHashJoin") == 1

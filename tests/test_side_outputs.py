"""Test the side outputs of reports and jobs. The malformed filenames, pages and cells are synthetic."""

import json

import pytest

from spendloom.catalog import QUERIES
from spendloom.sources.manifests import manifest_table
from spendloom.sources.reports import read_json_array
from tests.comparing import assert_same_rows
from tests.samples import START, landing_object, page, record, write_tables

VALID_PAGE = landing_object("spending_data_0_1.json", page(record()))
PROCESSED_PAGE = landing_object("spending_data_1_2.json", page(record()))
TRUNCATED_PAGE = landing_object("spending_data_2_x.json", "[{")


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        landed_files=[VALID_PAGE, PROCESSED_PAGE, TRUNCATED_PAGE],
        manifest_versions=[
            (
                1,
                START,
                json.dumps({"processed_files": [PROCESSED_PAGE["object_key"]] * 2}),
            ),
            (2, START, '{"proc'),
        ],
        run_outputs=[
            (
                1,
                1,
                START,
                json.dumps([PROCESSED_PAGE["object_key"], "s3://bucket/other.json"]),
            )
        ],
        source_records=[record(spending="$5", row_offset=4, tot_clms_2019="1.5")],
    )


@pytest.mark.parametrize(
    "query, quarantine, expected",
    [
        ("resume_offset", "malformed_names", [(TRUNCATED_PAGE["object_key"],)]),
        ("pending_files", "unreadable_manifests", [(2, START, '{"proc')]),
        ("manifest_import", "unreadable_manifests", [(2, START, '{"proc')]),
        ("manifest_update", "unreadable_manifests", [(2, START, '{"proc')]),
        (
            "landed_page_scan",
            "unreadable_pages",
            [(TRUNCATED_PAGE["object_key"], "[{")],
        ),
        (
            "landed_page_validation",
            "invalid_pages",
            [(TRUNCATED_PAGE["object_key"], None, "unreadable")],
        ),
        ("cast_loss_report", "lost_cells", [(4, "tot_spndng_2018", "$5")]),
    ],
)
def test_invalid_records_are_quarantined(
    spark, tables, tmp_path, query, quarantine, expected
):
    QUERIES[query](spark, tables, str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/*/{quarantine}"), expected)


def test_run_report_lists_files_to_load(spark, tables, tmp_path):
    QUERIES["run_report"](spark, tables, str(tmp_path))
    [output_dir] = tmp_path.glob("*/loaded_paths")
    assert json.loads("".join(read_json_array(f"file:{output_dir}"))) == [
        VALID_PAGE["object_key"]
    ]


def test_manifest_update_deduplicates_files(spark, tables, tmp_path):
    for _ in range(2):
        QUERIES["manifest_update"](spark, tables, str(tmp_path))
    manifest_df = manifest_table(spark, f"{tmp_path}/manifest").read()
    assert_same_rows(
        manifest_df, [(PROCESSED_PAGE["object_key"], None), ("other.json", None)]
    )


@pytest.mark.parametrize(
    "query",
    [
        "landed_page_validation",
        "landing_zone_compaction",
        "manifest_import",
        "spending_append_load",
        "stream_daily_landing_volume",
        "stream_keep_max",
    ],
)
def test_rerun_into_same_folder_is_idempotent(spark, tables, tmp_path, query):
    first_result = QUERIES[query](spark, tables, str(tmp_path)).collect()
    assert first_result
    assert_same_rows(QUERIES[query](spark, tables, str(tmp_path)), first_result)

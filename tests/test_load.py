"""Tests for the load jobs, with a focus on failure recovery. The malformed pages are synthetic."""

import json
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom.jobs.catchup import catch_up, summarize_monthly_versions
from spendloom.jobs.daily import daily_spending_run, run_daily
from spendloom.jobs.lake import Lake
from spendloom.jobs.load import load_new_files
from spendloom.jobs.snapshot import upsert
from spendloom.plans.landing import preview_load
from spendloom.sources.archive import Archive
from spendloom.sources.landing import LandingArea
from spendloom.sources.paged import TableSource
from spendloom.sources.reports import read_json_array
from spendloom.sources.tables import SCHEMAS, read_with_schema
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import RUN_DATE, frame, landing_object, page, published, record


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


def land(lake, *objects):
    return lake.landing.put(frame(lake.landing.spark, "landed_files", objects))


def first_year(lake, version=None):
    return (
        lake.snapshot.read(version)
        .filter("year = '2018'")
        .select("brand_name", "total_spending")
    )


def read_manifest_entries(lake):
    return sorted(
        (key.removeprefix(lake.landing.folder), version)
        for key, version in lake.manifest.read().collect()
    )


def processed_file_names(report):
    return [
        Path(path).name
        for path in json.loads("".join(read_json_array(report.processed_paths)))
    ]


def fail_commit_once(monkeypatch, table, version_number):
    """Fail the commit of the given version once, after its data is written but before it is published."""
    original_commit = table.commit

    def failing_commit(parts, after, **metadata):
        if after.number + 1 == version_number:
            monkeypatch.undo()
            raise SimulatedFailure
        return original_commit(parts, after, **metadata)

    monkeypatch.setattr(table, "commit", failing_commit)


def test_load_keeps_max_spending_and_skips_processed_files(spark, lake):
    land(
        lake,
        landing_object(
            "1.json", page(record("A", "5"), record("A", "4"), record("B", "5"))
        ),
        landing_object("cut.json", "[{"),
    )
    first_load = load_new_files(lake)
    assert (
        first_load.files.loaded,
        first_load.files.unreadable,
        first_load.files.long_rows,
    ) == (1, 1, 15)
    assert processed_file_names(first_load) == ["1.json"]

    land(
        lake,
        landing_object(
            "2.json", page(record("A", "3"), record("B", "6"), record("C", ""))
        ),
        landing_object("note.txt", "?"),
    )
    second_load = load_new_files(lake)
    file_statuses = [
        (Path(row["object_key"]).name, row["status"])
        for row in spark.read.parquet(second_load.files.path).collect()
    ]
    assert sorted(file_statuses) == [("2.json", "loaded"), ("cut.json", "unreadable")]
    assert_same_rows(first_year(lake), [("A", 5.0), ("B", 6.0), ("C", None)])
    assert_same_rows(first_year(lake, first_load.version), [("A", 5.0), ("B", 5.0)])
    assert read_manifest_entries(lake) == [("1.json", 1), ("2.json", 2)]

    manifest_version = lake.manifest.latest()
    third_load = load_new_files(lake)
    assert (
        third_load.version,
        lake.manifest.latest(),
        processed_file_names(third_load),
    ) == (second_load.version, manifest_version, [])


@pytest.mark.parametrize("stopped_table", ["snapshot", "manifest"])
def test_retrying_failed_append_does_not_duplicate_rows(
    spark, lake, tmp_path, monkeypatch, stopped_table
):
    legacy_path = tmp_path / "old"
    frame(spark, "published_spending", [published("A", 1.0)] * 2).write.parquet(
        str(legacy_path)
    )
    original_contents = {path: path.read_bytes() for path in legacy_path.iterdir()}
    lake.snapshot.adopt(str(legacy_path))
    land(lake, landing_object("1.json", page(record("A", "1"))))

    table = getattr(lake, stopped_table)
    fail_commit_once(monkeypatch, table, table.latest().number + 1)
    with pytest.raises(SimulatedFailure):
        load_new_files(lake, append=True)
    assert read_manifest_entries(lake) == []

    assert processed_file_names(load_new_files(lake, append=True)) == ["1.json"]
    assert_same_rows(first_year(lake), [("A", 1.0)] * 3)
    assert read_manifest_entries(lake) == [("1.json", 2)]
    assert {
        path: path.read_bytes() for path in legacy_path.iterdir()
    } == original_contents

    compacted_version = lake.snapshot.compact()
    assert_same_rows(first_year(lake), [("A", 1.0)])
    assert lake.snapshot.compact() == compacted_version


@pytest.mark.parametrize("stopped_table", ["snapshot", "manifest"])
def test_daily_run_recovers_from_failed_commit(spark, lake, monkeypatch, stopped_table):
    source = TableSource(frame(spark, "source_records", samples.source([1, 2, 1500])))
    fail_commit_once(monkeypatch, getattr(lake, stopped_table), 1)
    with pytest.raises(SimulatedFailure):
        run_daily(source, lake, RUN_DATE)

    extract_report, _ = run_daily(source, lake, RUN_DATE)
    assert (extract_report.new_offset, extract_report.pages.count()) == (1501, 0)
    assert_same_rows(
        first_year(lake), [("Brand 1", 1.0), ("Brand 2", 2.0), ("Brand 1500", 1500.0)]
    )
    assert read_manifest_entries(lake) == [
        ("spending_data_0_3_2025-09-01.json", 1),
        ("spending_data_1000_1501_2025-09-01.json", 1),
    ]


def test_daily_run_is_idempotent(spark, lake, tmp_path):
    tables_dir = samples.write_tables(
        tmp_path / "tables", source_records=samples.source(range(3))
    )

    def run_and_get_state():
        daily_spending_run(spark, tables_dir, str(tmp_path / "lake"))
        return (
            lake.snapshot.latest(),
            lake.manifest.latest(),
            lake.landing.listing().collect(),
        )

    assert run_and_get_state() == run_and_get_state()


def test_catch_up_loads_backlog_by_month_and_resumes_after_failure(lake, monkeypatch):
    listing_df = land(
        lake,
        landing_object("march.json", page(record("A", "5"))),
        landing_object(
            "april.json", page(record("A", "4"), record("B", "NaN")), hours=800
        ),
        landing_object("may.json", "[]", hours=1500),
        landing_object("june.json", "[{", hours=2300),
        landing_object("july.json", page(record("A", "7")), hours=3000),
    )
    fail_commit_once(monkeypatch, lake.snapshot, 2)
    with pytest.raises(SimulatedFailure):
        catch_up(lake, listing_df)
    assert_same_rows(first_year(lake), [("A", 5.0)])

    catch_up(lake, listing_df)
    expected = [
        ("2025-03", "2018", 1, 5.0),
        ("2025-04", "2018", 2, 5.0),
        ("2025-07", "2018", 2, 7.0),
    ]
    assert_same_rows(
        summarize_monthly_versions(lake.snapshot).filter("year = '2018'"), expected
    )
    assert read_manifest_entries(lake) == [
        ("april.json", 2),
        ("july.json", 4),
        ("march.json", 1),
        ("may.json", 3),
    ]


def test_upsert_preserves_keys_missing_from_batch(spark, lake):
    existing_rows = [
        published("Kept", 1.0),
        published("Kept", 2.0),
        published("Raised", None),
        published("Lower", 9.0),
    ]
    lake.snapshot.append(
        frame(spark, "published_spending", existing_rows), lake.snapshot.latest()
    )
    incoming_records = [record(name, "3") for name in ("Raised", "Lower", "New")]
    changes_df = upsert(lake.snapshot, frame(spark, "source_records", incoming_records))

    assert_same_rows(
        first_year(lake), [("Kept", 2.0), ("Raised", 3.0), ("Lower", 9.0), ("New", 3.0)]
    )
    outcomes_df = changes_df.filter("year = '2018'").select("brand_name", "outcome")
    assert_same_rows(
        outcomes_df,
        [("Raised", "raised"), ("Lower", "lower_rejected"), ("New", "inserted")],
    )


def corrupt_body_column(path, row_groups):
    """Corrupt the body column in the given row groups so that any scan that reads it fails."""
    metadata = pq.read_metadata(path)
    with path.open("r+b") as file:
        for index in row_groups:
            body_chunk = metadata.row_group(index).column(3)
            file.seek(body_chunk.dictionary_page_offset)
            file.write(b"\xff" * body_chunk.total_compressed_size)


@pytest.mark.parametrize("order", ["object_key", "landed_at"])
def test_row_groups_without_pending_files_are_pruned(spark, tmp_path, order):
    objects = [
        landing_object(
            f"spending_data_{start}_{start + 1}.json",
            "[{" if start in (3, 99) else page(record()),
            24 * start,
        )
        for start in range(200)
    ]
    table = samples.arrow_table(SCHEMAS["landed_files"], objects).sort_by(order)
    path = tmp_path / "archive.parquet"
    pq.write_table(table, path, row_group_size=5)
    pending_keys = [objects[start]["object_key"] for start in (3, 99, 198, 199)]
    row_groups = enumerate(batched(table["object_key"].to_pylist(), 5))
    matching_groups = {
        index
        for index, keys in row_groups
        if any(min(keys) <= key <= max(keys) for key in pending_keys)
    }
    assert len(matching_groups) <= 2 * len(pending_keys)
    corrupt_body_column(path, set(range(40)) - matching_groups)
    archive = Archive(read_with_schema(spark, str(path), "landed_files"))
    processed_df = frame(
        spark,
        "landed_files",
        [obj for obj in objects if obj["object_key"] not in pending_keys],
    )

    status_counts_df = (
        preview_load(archive.objects, processed_df).groupBy("status").count()
    )
    assert_same_rows(
        status_counts_df, [("already_processed", 196), ("unreadable", 2), ("loaded", 2)]
    )
    lake = Lake.at(spark, str(tmp_path / "lake"), archive=archive)
    first_load = load_new_files(lake, processed=processed_df)
    assert (first_load.files.loaded, first_load.files.unreadable) == (2, 2)

    corrupt_body_column(path, matching_groups)
    paths_before = set(tmp_path.rglob("*"))
    second_load = load_new_files(lake, processed=processed_df)
    assert (
        second_load.files.loaded,
        second_load.files.unreadable,
        processed_file_names(second_load),
    ) == (0, 2, [])
    assert set(tmp_path.rglob("*")) == paths_before


def test_unreadable_file_is_retried_after_being_fixed(lake):
    land(lake, landing_object("cut.json", "[{"))
    load_new_files(lake)
    Path(lake.landing.uri.removeprefix("file:"), "cut.json").write_text(page(record()))
    assert processed_file_names(load_new_files(lake)) == ["cut.json"]


def test_daily_run_lists_files_once_and_skips_listing_with_inventory(
    spark, lake, monkeypatch
):
    land(lake, landing_object("spending_data_0_1.json", page(*samples.source([0]))))
    inventory_df = spark.createDataFrame(
        lake.landing.listing().drop("stored_name").toArrow()
    )
    scan_calls = []
    original_scan = LandingArea._scan_folder
    monkeypatch.setattr(
        LandingArea,
        "_scan_folder",
        lambda landing: scan_calls.append(landing) or original_scan(landing),
    )

    def run(record_count, **options):
        source = TableSource(
            frame(spark, "source_records", samples.source(range(record_count)))
        )
        return sorted(
            processed_file_names(
                run_daily(
                    source, Lake.at(spark, lake.landing.root, **options), RUN_DATE
                )[1]
            )
        )

    assert run(2) == ["spending_data_0_1.json", "spending_data_1_2_2025-09-01.json"]
    assert run(3, inventory=inventory_df) == ["spending_data_2_3_2025-09-01.json"]
    assert len(scan_calls) == 1

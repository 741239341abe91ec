"""Tests for repairs, retractions, exports and version expiry. Lost writes and bad pages are simulated."""

import json
import shutil
from pathlib import Path

import pytest

from spendloom.jobs.corrections import repair_lost_loads, retract_files
from spendloom.jobs.export import Export
from spendloom.jobs.lake import Lake
from spendloom.jobs.load import load_new_files
from spendloom.plans.lineage import find_lost_loads
from spendloom.sources.reports import read_json_array
from spendloom.sources.storage import Folder
from spendloom.sources.versioned import ExpiredVersionError
from tests.comparing import assert_same_rows
from tests.samples import frame, landing_object, page, published, record
from tests.test_load import first_year, land, read_manifest_entries


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_lost_write_is_detected_and_repaired(spark, lake):
    pages = {
        "1.json": [("A", "5"), ("B", "1")],
        "2.json": [("A", "5"), ("B", "2"), ("C", "")],
        "3.json": [("D", "1")],
    }
    land(
        lake,
        *(
            landing_object(name, page(*(record(*values) for values in records)))
            for name, records in pages.items()
        ),
    )
    loaded_version = load_new_files(lake).version
    corrupted_df = (
        lake.snapshot.read()
        .filter("brand_name != 'C'")
        .replace(2.0, 1.0, "total_spending")
    )
    lake.snapshot.replace(corrupted_df, loaded_version)
    (local(lake.landing.uri) / "3.json").unlink()
    audit_df = find_lost_loads(lake.landing.pages(), lake.snapshot.read())
    assert_same_rows(audit_df, [(f"{lake.landing.folder}2.json", 15, 5, 1)])

    repair = repair_lost_loads(lake)
    assert json.loads("".join(read_json_array(repair.paths))) == [
        f"{lake.landing.uri}/2.json"
    ]
    assert_same_rows(lake.snapshot.read(), lake.snapshot.read(loaded_version))
    assert_same_rows(
        spark.read.parquet(f"{lake.reports}/*/deleted_files"),
        [(f"{lake.landing.folder}3.json",)],
    )
    assert find_lost_loads(lake.landing.pages(), lake.snapshot.read()).isEmpty()
    assert [name for name, _ in read_manifest_entries(lake)] == list(pages)

    second_repair = repair_lost_loads(lake)
    assert (second_repair.version, "".join(read_json_array(second_repair.paths))) == (
        repair.version,
        "[]",
    )


def test_retraction_restores_previous_values_and_persists_across_runs(
    spark, lake, tmp_path
):
    frame(spark, "published_spending", [published("Old", 1.0)]).write.parquet(
        str(tmp_path / "old")
    )
    lake.snapshot.adopt(str(tmp_path / "old"))
    bad_file = landing_object(
        "bad.json",
        page(record("Old", "9"), record("A", "9"), record("B", "5"), record("C", "9")),
    )
    pending_file = landing_object("worse.json", page(record("A", "99")))
    land(
        lake,
        landing_object("good.json", page(record("A", "5"), record("B", "5"))),
        bad_file,
    )
    loaded_version = load_new_files(lake).version
    land(lake, pending_file)

    files_df = frame(spark, "landed_files", [bad_file, pending_file])
    outcomes_df = retract_files(lake, files_df).filter("year = '2018'")
    expected = [("Old", 9.0, 1.0, "lowered"), ("A", 9.0, 5.0, "lowered")]
    expected += [("B", 5.0, 5.0, "unchanged"), ("C", 9.0, None, "removed")]
    assert_same_rows(
        outcomes_df.select("brand_name", "old_spending", "new_spending", "outcome"),
        expected,
    )
    retract_files(lake, files_df)
    load_new_files(lake)
    repair_lost_loads(lake)
    assert_same_rows(first_year(lake), [("Old", 1.0), ("A", 5.0), ("B", 5.0)])
    assert (
        first_year(lake, loaded_version).count() == 4
        and lake.landing.listing().count() == 3
    )


@pytest.mark.parametrize("has_links", [True, False])
def test_failed_export_leaves_previous_export_intact(
    spark, lake, tmp_path, monkeypatch, has_links
):
    monkeypatch.setattr(Folder, "has_links", has_links)
    table_path = str(tmp_path / "spending")
    manifest_path = tmp_path / "processed.json"
    export = Export(lake, table_path, str(manifest_path), "s3a://bucket/")
    for number in (1, 2):
        land(lake, landing_object(f"{number}.json", page(record("A", str(number)))))
        load_new_files(lake)
        export.publish()
    snapshot_df = lake.snapshot.read()
    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        patched.setattr(
            lake.snapshot,
            "read",
            lambda: snapshot_df.filter(
                "if(year = '2022', raise_error('disk full'), true)"
            ),
        )
        export.publish()

    assert spark.read.parquet(table_path).dtypes == snapshot_df.dtypes
    assert_same_rows(spark.read.parquet(table_path), snapshot_df)
    paths = sorted(json.loads(manifest_path.read_text())["processed_files"])
    assert paths == [
        f"s3a://bucket/{lake.landing.folder}{number}.json" for number in (1, 2)
    ]


@pytest.mark.parametrize("has_links", [True, False])
def test_export_does_not_overwrite_unrelated_files(
    lake, tmp_path, monkeypatch, has_links
):
    monkeypatch.setattr(Folder, "has_links", has_links)
    (tmp_path / "spending").mkdir()
    (tmp_path / "spending" / "mine.parquet").write_text("precious")
    with pytest.raises(FileExistsError):
        Export(
            lake, str(tmp_path / "spending"), str(tmp_path / "processed.json")
        ).publish()
    assert (tmp_path / "spending" / "mine.parquet").read_text() == "precious"
    assert not (tmp_path / "processed.json").exists()


def test_moved_lake_does_not_depend_on_original_path(spark, lake, tmp_path):
    land(lake, landing_object("1.json", page(record("A", "5"))))
    load_new_files(lake)
    shutil.move(tmp_path / "lake", tmp_path / "moved")
    moved_lake = Lake.at(spark, str(tmp_path / "moved"))
    Export(
        moved_lake, str(tmp_path / "spending"), str(tmp_path / "processed.json")
    ).publish()
    assert spark.read.parquet(str(tmp_path / "spending")).count() == 5
    assert load_new_files(moved_lake).files.loaded == 0


def test_expire_deletes_old_parts_from_current_run_and_reports_those_from_earlier_runs(
    spark, lake
):
    reopened_lake = Lake.at(spark, lake.landing.root)
    versions = []
    for number, current_lake in enumerate([lake, reopened_lake, reopened_lake]):
        land(
            current_lake,
            landing_object(f"{number}.json", page(record(f"Brand {number}"))),
        )
        versions.append(load_new_files(current_lake).version)

    for _ in range(2):
        assert reopened_lake.snapshot.expire(keep=1) == versions[0].parts
        assert [local(version.parts[0]).exists() for version in versions] == [
            True,
            False,
            True,
        ]
    for version in versions[:2]:
        with pytest.raises(ExpiredVersionError):
            lake.snapshot.read(version)
    with pytest.raises(ValueError):
        lake.snapshot.expire(keep=0)
    assert first_year(lake).count() == 3 and load_new_files(lake).version == versions[2]

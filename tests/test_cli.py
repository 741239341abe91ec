"""CLI tests, from migrating an existing table to building the warehouse. Buckets and malformed lists are synthetic."""

import json

import pytest

from spendloom.catalog import QUERIES
from spendloom.cli import main
from spendloom.sources.tables import table_path
from tests import samples
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_migration_and_daily_run_end_to_end(spark, run, tmp_path):
    old_rows = [samples.published("Old", 1.0), samples.published("Old", 2.0)]
    records = samples.source(range(5))
    tables = samples.write_tables(
        tmp_path / "tables", source_records=records, published_spending=old_rows
    )
    pages_dir = tmp_path / "lake" / "raw"
    pages_dir.mkdir(parents=True)
    (pages_dir / "spending_data_0_3_2025-01-01.json").write_text(
        samples.page(*samples.source(range(3)))
    )
    manifest = tmp_path / "processed.json"
    manifest.write_text(
        json.dumps(
            {"processed_files": ["s3a://bucket/raw/spending_data_0_3_2025-01-01.json"]}
        )
    )
    lake_args = ("--lake", tmp_path / "lake", "--page-folder", "raw")
    source_args = (
        "--source",
        table_path(tables, "source_records"),
        "--run-date",
        "2025-02-02",
    )

    run(
        "take-over",
        *lake_args,
        "--published",
        table_path(tables, "published_spending"),
        "--manifest",
        manifest,
    )
    daily_output = run(
        "daily", *lake_args, *source_args, "--export", tmp_path / "current"
    )
    assert json.loads(daily_output) == [
        f"file:{pages_dir}/spending_data_3_5_2025-02-02.json"
    ]
    assert json.loads(run("extract", *lake_args, *source_args)) == {
        "new_offset": 5,
        "pages": 0,
    }

    (pages_dir / "by_hand.json").write_text(samples.page(samples.record()))
    assert (
        json.loads(
            run("load", *lake_args, "--processed", '["s3://bucket/raw/by_hand.json"]')
        )
        == []
    )

    snapshot = spark.read.parquet(
        *json.loads(run("status", *lake_args))["parts"]
    ).filter("year = '2018'")
    expected = [("Old", 2.0), ("Brand 3", 3.0), ("Brand 4", 4.0)]
    assert_same_rows(snapshot.select("brand_name", "total_spending"), expected)
    run("export", *lake_args, "--to", tmp_path / "current")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "current" / "spending")).filter(
            "year = '2018'"
        ),
        snapshot,
    )

    run("changes", *lake_args, "--since", 1, "--result", tmp_path / "changes")
    changes = spark.read.parquet(str(tmp_path / "changes")).filter("year = '2018'")
    assert_same_rows(
        changes.select("brand_name", "change"),
        [("Brand 3", "inserted"), ("Brand 4", "inserted")],
    )

    run("compact", *lake_args)
    exported = json.loads(run("export-manifest", *lake_args))["processed_files"]
    assert sorted(exported) == sorted(map(str, pages_dir.glob("spending_data_*")))

    models_dir = json.loads(run("warehouse", *lake_args))["notes"]["models"]
    assert (
        spark.read.parquet(f"{models_dir}/dashboard_totals")
        .filter("grain = 'all'")
        .first()["spending"]
        == 9.0
    )

    # The migrated table is missing the rows from the page listed in its manifest.
    assert json.loads(run("repair", *lake_args)) == [
        f"file:{pages_dir}/spending_data_0_3_2025-01-01.json"
    ]
    assert "removed" in run("retract", *lake_args, daily_output)
    expired_paths = json.loads(run("expire", *lake_args, "--keep", 1))
    assert {path.split("/")[-3] for path in expired_paths} == {
        "snapshot",
        "manifest",
        "exports",
    }


def test_exported_pages_work_as_report_input_and_archive(spark, run, tmp_path):
    download_dir = samples.write_tables(
        tmp_path / "download", source_records=samples.source(range(5))
    )
    source_path = table_path(download_dir, "source_records")
    run("extract", "--lake", tmp_path / "old", "--source", source_path)
    run("export-tables", "--lake", tmp_path / "old", "--tables", tmp_path / "tables")
    run(
        "run",
        "landed_page_validation",
        "--tables",
        tmp_path / "tables",
        "--result",
        tmp_path / "verdicts",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "verdicts")).drop("object_key"), [(5, "ok")]
    )

    archive_args = (
        "--lake",
        tmp_path / "new",
        "--archive",
        table_path(str(tmp_path / "tables"), "landed_files"),
    )
    assert json.loads(run("extract", *archive_args, "--source", source_path)) == {
        "new_offset": 5,
        "pages": 0,
    }
    [line] = run("load", *archive_args).splitlines()
    assert len(json.loads(line)) == 1


def test_counts_words_in_file(spark, run, tmp_path):
    (tmp_path / "text.txt").write_text("to be or\nnot to  be")
    run("count-words", tmp_path / "text.txt", "--result", tmp_path / "counts")
    counts = spark.read.parquet(str(tmp_path / "counts"))
    assert_same_rows(counts, [("to", 2), ("be", 2), ("or", 1), ("not", 1), ("", 1)])


def test_lists_every_query_with_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert descriptions.keys() == QUERIES.keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_runs_report_by_name(run, odd_tables):
    assert "1100" in run("run", "resume_offset", "--tables", odd_tables)


def test_named_job_resumes_from_output_directory(run, tmp_path):
    tables = samples.write_tables(
        tmp_path / "tables", source_records=samples.source(range(5))
    )
    args = ("--tables", tables, "--out", tmp_path / "out")
    assert [
        "spending_data_0_5" in run("run", "land_new_pages", *args) for _ in range(2)
    ] == [True, False]
    with pytest.raises(SystemExit, match="takes no --out"):
        run("run", "word_count", *args)


@pytest.mark.parametrize("processed", ['["cut', '{"a": 1}', "[1]"])
def test_rejects_malformed_processed_files_list(run, tmp_path, processed):
    with pytest.raises(SystemExit):
        run("load", "--lake", tmp_path, "--processed", processed)

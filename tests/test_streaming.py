"""Streaming tests across restarts. The last micro-batch is replayed on each restart. Malformed pages are synthetic."""

import datetime as dt
import json
import os
import shutil
import time
from pathlib import Path

import pytest

from spendloom.jobs.lake import Lake
from spendloom.sources.tables import SCHEMAS
from spendloom.sources.versioned import VersionedTable, read_parts
from spendloom.streaming import ingest, monitors, records, totals
from spendloom.streaming.running import MAX_LOG_PARTS, replay_table, start_file_sink
from tests.comparing import assert_same_rows
from tests.samples import (
    NAN,
    START,
    remove_last_checkpoint_commit,
    frame,
    landing_object,
    page,
    published,
    record,
)


class StreamSource:
    """A Parquet streaming source for one table that tests can append rows to between runs."""

    def __init__(self, spark, base_dir: Path, name: str):
        self.spark = spark
        self.path = base_dir / name
        self.name = name
        self.path.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self.path))

    def add(self, *rows):
        frame(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            str(self.path)
        )


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name: StreamSource(spark, tmp_path, name)


@pytest.fixture
def table(spark, tmp_path):
    return lambda schema: VersionedTable(spark, str(tmp_path / "table"), schema)


def run_and_remove_last_commit(query, table):
    query.awaitTermination()
    remove_last_checkpoint_commit(f"{table.root}/stream")


def test_ingest_reads_each_file_once_and_reports_unreadable_files(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    malformed_files = [
        landing_object("cut.json", "[{"),
        landing_object("empty.json", ""),
    ]
    initial_files = [
        landing_object("1.json", page(record("A", "5"), record("B", "5"))),
        *malformed_files,
    ]
    late_files = [
        landing_object("2.json", page(record("A", "4"), record("B", "6"))),
        landing_object("sub/3.json", page(record("C"))),
    ]
    for objects in (initial_files, late_files):
        lake.landing.put(frame(spark, "landed_files", objects))
        run_and_remove_last_commit(ingest.start_ingest(lake), lake.snapshot)
    ingest.report_empty_pages(lake)

    assert lake.snapshot.latest().number == 2
    first_year_df = (
        lake.snapshot.read()
        .filter("year = '2018'")
        .select("brand_name", "total_spending")
    )
    assert_same_rows(first_year_df, [("A", 5.0), ("B", 6.0)])
    unreadable_files = (
        spark.read.parquet(f"{lake.reports}/*/files")
        .filter("status = 'unreadable'")
        .collect()
    )
    assert sorted(Path(row["object_key"]).name for row in unreadable_files) == [
        "cut.json",
        "empty.json",
    ]


def test_ingest_handles_special_characters_in_file_names(spark, tmp_path):
    names = [
        "é製\U0001f48a.json",
        "a\\b.json",
        "{a,b}?.json",
        "a+b #%41.json",
        "x._COPYING_.json",
        "line\nbreak.json",
    ]
    objects = [landing_object(name, page(record(name))) for name in names]
    lake = Lake.at(spark, str(tmp_path))
    lake.landing.put(frame(spark, "landed_files", objects))
    ingest.start_ingest(lake).awaitTermination()

    assert {row["brand_name"] for row in lake.snapshot.read().collect()} == set(names)
    reported_keys_df = spark.read.parquet(f"{lake.reports}/*/files").select(
        "object_key"
    )
    assert_same_rows(reported_keys_df, [(obj["object_key"],) for obj in objects])


@pytest.mark.parametrize("most_log_parts", [2, MAX_LOG_PARTS])
def test_best_rows_recovers_state_on_restart_and_emits_only_updated_keys(
    spark, feed, table, most_log_parts
):
    source = feed("source_records")
    updates_table = table(records.UPDATES_SCHEMA)
    for batch in (
        [record("A", "5")],
        [record("B", "5"), record(None, None)],
        [record("A", "4"), record(None, "1")],
    ):
        source.add(*batch)
        query = records.start_best_rows(
            source.stream, updates_table, most_log_parts=most_log_parts
        )
        run_and_remove_last_commit(query, updates_table)
    assert len(updates_table.latest().parts) == min(3, most_log_parts)

    def select_first_year(df):
        return df.filter("year = '2018'").select(
            "brand_name", "total_spending", "rows_seen"
        )

    last_batch_df = read_parts(
        spark, updates_table.schema, updates_table.latest().parts[-1:]
    )
    assert_same_rows(select_first_year(last_batch_df), [("A", 5.0, 2), (None, 1.0, 2)])
    state_df = records.latest_updates(updates_table.read())
    assert_same_rows(
        select_first_year(state_df), [("A", 5.0, 2), ("B", 5.0, 1), (None, 1.0, 2)]
    )


def test_deduplicates_records_across_restarts(spark, feed, tmp_path):
    source = feed("landed_files")
    output_dir = str(tmp_path / "distinct records")
    for file in (
        landing_object(
            "spending_data_0_2.json", page(record("A", ""), record("A", ""))
        ),
        landing_object(
            "spending_data_0_3.json",
            page(record("A", ""), record("A", None), record("B", "")),
            hours=-5000,
        ),
    ):
        source.add(file)
        records.start_distinct_records(source.stream, output_dir).awaitTermination()
        remove_last_checkpoint_commit(f"{output_dir}/stream")

    expected = [(0, "A", ""), (1, "A", ""), (1, "A", None), (2, "B", "")]
    distinct_df = records.read_distinct_records(spark, output_dir)
    assert_same_rows(
        distinct_df.select("row_offset", "brnd_name", "tot_spndng_2018"), expected
    )


@pytest.mark.parametrize("most_log_parts", [1, MAX_LOG_PARTS])
def test_restated_values_replace_previous_values_in_totals(feed, table, most_log_parts):
    source = feed("published_spending")
    totals_table = table(totals.TOTALS_SCHEMA)
    steps = [
        (
            [published("A", -(2.0**100)), published("B", 5.0), published("C", NAN)],
            (2, -(2.0**100)),
        ),
        (
            [
                published("A", 0.25),
                published("B", 4.0),
                published("B", 5.0),
                published(None, 1.0),
            ],
            (3, 6.25),
        ),
        ([published("A", 0.125), published("B", 7.0), published(None, 1.0)], (3, 8.25)),
    ]
    for batch, expected in steps:
        source.add(*batch)
        query = totals.start_manufacturer_totals(
            source.stream, totals_table, most_log_parts=most_log_parts
        )
        run_and_remove_last_commit(query, totals_table)
        assert_same_rows(
            totals.current_totals(totals_table), [("Acme", "2018", *expected)]
        )
        assert len(totals_table.latest().parts) <= most_log_parts


def test_small_batch_updates_only_affected_state_and_totals(spark, feed, table):
    source = feed("published_spending")
    totals_table = table(totals.TOTALS_SCHEMA)
    initial_rows = [
        published(f"Brand {i}", 1.0, manufacturer_name=str(i % 50))
        for i in range(20_000)
    ]
    for batch in (initial_rows, [initial_rows[7] | {"total_spending": 3.0}]):
        source.add(*batch)
        query = totals.start_manufacturer_totals(
            source.stream, totals_table, expected_figures=len(batch)
        )
        query.awaitTermination()

    [state_metrics] = query.lastProgress["stateOperators"]
    assert (state_metrics["numRowsTotal"], state_metrics["numRowsUpdated"]) == (20, 1)
    assert_same_rows(
        read_parts(spark, totals_table.schema, totals_table.latest().parts[-1:]),
        [("7", "2018", 0, 0, 2.0)],
    )
    assert_same_rows(
        totals.current_totals(totals_table).filter("spending != 400"),
        [("7", "2018", 400, 402.0)],
    )


def test_ingest_skips_no_files_after_checkpoint_loss(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    for name in "ABC":
        lake.landing.put(
            frame(
                spark,
                "landed_files",
                [landing_object(f"{name}.json", page(record(name)))],
            )
        )
        ingest.start_ingest(lake).awaitTermination()
        if name == "A":
            shutil.rmtree(tmp_path / "snapshot" / "stream")
    assert_same_rows(
        lake.snapshot.read().filter("year = '2018'").select("brand_name"),
        ["A", "B", "C"],
    )


@pytest.mark.parametrize("stream", ["best_rows", "totals", "volume", "alerts"])
def test_stateful_stream_fails_after_checkpoint_loss(feed, table, tmp_path, stream):
    start_query, schema, inputs = {
        "best_rows": (
            records.start_best_rows,
            records.UPDATES_SCHEMA,
            {"source_records": [record()]},
        ),
        "totals": (
            totals.start_manufacturer_totals,
            totals.TOTALS_SCHEMA,
            {"published_spending": [published("A", 1)]},
        ),
        "volume": (
            monitors.start_daily_volume,
            monitors.VOLUME_SCHEMA,
            {"landed_files": [landing_object("1.json", "[]")]},
        ),
        "alerts": (
            monitors.start_overdue_alerts,
            monitors.ALERTS_SCHEMA,
            {"landed_files": [], "run_outputs": []},
        ),
    }[stream]
    sources = [feed(name) for name in inputs]
    target_table = table(schema)
    for source in sources:
        source.add(*inputs[source.name])
    start_query(*(source.stream for source in sources), target_table).awaitTermination()
    shutil.rmtree(tmp_path / "table" / "stream")
    with pytest.raises(Exception, match="was written under another checkpoint"):
        start_query(
            *(source.stream for source in sources), target_table
        ).awaitTermination()
    assert target_table.latest().number == 1


def test_late_file_updates_daily_volume_for_its_event_date(feed, table):
    source = feed("landed_files")
    volume_table = table(monitors.VOLUME_SCHEMA)
    on_time_files = [
        landing_object("1.json", "[{}]"),
        landing_object("2.json", "[]", hours=24 * 40),
    ]
    for batch in (on_time_files, [landing_object("3.json", "[{", hours=11.9)]):
        source.add(*batch)
        run_and_remove_last_commit(
            monitors.start_daily_volume(source.stream, volume_table), volume_table
        )
    assert_same_rows(
        volume_table.read(),
        [(dt.date(2025, 3, 1), 2, 6, 1, 1), (dt.date(2025, 4, 10), 1, 2, 0, 0)],
    )


def test_overdue_alert_is_cleared_by_late_report_and_suppressed_by_early_report(
    feed, table
):
    file_source = feed("landed_files")
    output_source = feed("run_outputs")
    alerts_table = table(monitors.ALERTS_SCHEMA)

    def make_run_output(run_id, hours, *names):
        keys = [landing_object(name, "")["object_key"] for name in names]
        return run_id, 1, START + dt.timedelta(hours=hours), json.dumps(keys)

    def run_and_collect_alerts():
        run_and_remove_last_commit(
            monitors.start_overdue_alerts(
                file_source.stream, output_source.stream, alerts_table
            ),
            alerts_table,
        )
        return sorted(
            Path(row["object_key"]).name for row in alerts_table.read().collect()
        )

    file_source.add(landing_object("cleared.json", ""), landing_object("slow.json", ""))
    output_source.add(
        make_run_output(1, 1, "early.json"),
        make_run_output(2, 24.01, "slow.json"),
        make_run_output(3, -0.01, "slow.json"),
    )
    assert run_and_collect_alerts() == ["cleared.json", "slow.json"]

    file_source.add(landing_object("early.json", ""))
    output_source.add(make_run_output(4, 24, "cleared.json"))
    assert run_and_collect_alerts() == ["slow.json"]

    output_source.add(
        make_run_output(5, -1, "cleared.json", "early.json"),
        make_run_output(6, 30, "cleared.json", "early.json"),
    )
    assert run_and_collect_alerts() == ["slow.json"]


def test_starting_stream_preserves_session_config(spark, feed, table):
    original_conf = spark.conf.getAll
    monitors.start_daily_volume(
        feed("landed_files").stream, table(monitors.VOLUME_SCHEMA)
    ).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_multi_file_table_is_fully_replayed_without_copying(spark, tmp_path):
    path = tmp_path / "documents.parquet"
    spark.range(0, 60, numPartitions=6).selectExpr("string(id) AS text").write.parquet(
        str(path)
    )
    for age_in_years, file in enumerate(path.glob("part-*")):
        os.utime(file, (0, time.time() - age_in_years * 365 * 86400))

    output_dir = str(tmp_path / "out")
    query = start_file_sink(
        replay_table(spark, str(tmp_path), "documents", output_dir), output_dir
    )
    query.awaitTermination()
    assert [progress["numInputRows"] for progress in query.recentProgress] == [
        20,
        20,
        20,
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/rows"), spark.read.parquet(str(path))
    )
    assert not Path(output_dir, "replay").exists()

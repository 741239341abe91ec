"""Tests for the landing jobs. The API, its URL and its failures are mocked."""

import datetime as dt
import io
import json
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from spendloom.jobs.extract import backfill_gaps, land_outstanding
from spendloom.schema import CELLS
from spendloom.sources.archive import Archive
from spendloom.sources.landing import LandingArea
from spendloom.sources.paged import Endpoint, HttpSource, PageRequestError, TableSource
from spendloom.sources.pages import wide_records
from spendloom.streaming.follow import follow_source, read_landed_page_counts
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import (
    EDGE_CASE_CELLS,
    RUN_DATE,
    to_source_record,
    frame,
    landing_object,
    page,
    record,
)

NEXT_DAY = RUN_DATE + dt.timedelta(days=1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingArea(spark, str(tmp_path))


def list_landing_files(landing) -> dict[str, Path]:
    return {
        path.name: path
        for path in Path(landing.uri.removeprefix("file:")).glob("*.json")
    }


def read_landed_numbers(landing) -> list[int]:
    return sorted(
        item["Number"]
        for path in list_landing_files(landing).values()
        for item in json.loads(path.read_text())
    )


def table_source(spark, records):
    return TableSource(frame(spark, "source_records", records))


def endpoint(record_count, get_status=lambda offset, size: 200, text=None):
    """Return an in-memory mock API endpoint that serves records numbered by offset."""

    def opener(url, timeout):
        query = parse_qs(urlsplit(url).query)
        offset = int(query["offset"][0])
        size = int(query["size"][0])
        records = [
            {"Number": number}
            for number in range(offset, min(offset + size, record_count))
        ]
        response = io.BytesIO((text or json.dumps(records, indent=1)).encode())
        response.status = get_status(offset, size)
        return response

    return Endpoint(
        "https://source.invalid/data?format=json",
        attempts=2,
        backoff_seconds=0,
        opener=opener,
    )


def test_pages_preserve_raw_values_in_offset_order(spark, landing):
    values = [*EDGE_CASE_CELLS, "\U0001f48a\u2028\x00", "x" * 3000]
    records = [
        record(value, value, row_offset=3 * index) for index, value in enumerate(values)
    ]
    report = land_outstanding(table_source(spark, records[::-1]), landing, RUN_DATE)

    [(name, path)] = list_landing_files(landing).items()
    assert name == f"spending_data_0_{report.new_offset}_2025-09-01.json"
    assert report.new_offset == records[-1]["row_offset"] + 1
    assert b"\n" not in path.read_bytes()
    assert json.loads(path.read_bytes()) == [to_source_record(row) for row in records]
    assert_same_rows(
        wide_records(landing.pages()),
        [tuple(row[column] for column in CELLS) for row in records],
    )


def test_incremental_extract_lands_only_new_records(spark, landing):
    land_outstanding(
        table_source(spark, samples.source(range(1200))), landing, RUN_DATE
    )
    rerun_report = land_outstanding(
        table_source(spark, samples.source(range(1200))), landing, NEXT_DAY
    )
    assert (rerun_report.new_offset, rerun_report.pages.count()) == (1200, 0)

    incremental_report = land_outstanding(
        table_source(spark, samples.source([*range(1300), 7000])), landing, NEXT_DAY
    )
    assert_same_rows(
        incremental_report.pages.drop("file_name"), [(1200, 1300, 100), (6200, 7001, 1)]
    )
    assert len(list_landing_files(landing)) == 4


@pytest.mark.parametrize("failing_offset", [0, 2000])
def test_restart_after_failed_request_does_not_skip_or_rewrite_pages(
    spark, landing, failing_offset
):
    failing_endpoint = endpoint(
        5500,
        lambda offset, size: 503 if (offset, size) == (failing_offset, 1000) else 200,
    )
    with pytest.raises(
        Exception, match=f"offset {failing_offset} failed: HTTP status 503"
    ):
        land_outstanding(
            HttpSource(spark, failing_endpoint, connections=4), landing, RUN_DATE
        )
    mtimes_before = {
        name: path.stat().st_mtime_ns
        for name, path in list_landing_files(landing).items()
    }
    assert failing_offset not in read_landed_numbers(landing)

    report = land_outstanding(
        HttpSource(spark, endpoint(6200), connections=4), landing, NEXT_DAY
    )
    assert report.new_offset == 6200
    assert read_landed_numbers(landing) == list(range(6200))
    assert (
        mtimes_before.items()
        <= {
            name: path.stat().st_mtime_ns
            for name, path in list_landing_files(landing).items()
        }.items()
    )


def test_task_retry_after_partial_landing_is_idempotent(spark, landing):
    def fail_first_attempt(offset, size):
        task_context = TaskContext.get()
        return (
            503
            if task_context and task_context.attemptNumber() == 0 and offset == 7000
            else 200
        )

    source = HttpSource(spark, endpoint(8000, fail_first_attempt), connections=1)
    landing.land(source.pages(0, 3000), RUN_DATE)
    assert landing.land(source.pages(0, 8000), RUN_DATE).count() == 8
    assert read_landed_numbers(landing) == list(range(8000))


def test_existing_file_with_different_content_is_not_overwritten(spark, landing):
    name = "spending_data_0_5_2025-09-01.json"
    landing.put(frame(spark, "landed_files", [landing_object(name, "[{")]))
    with pytest.raises(Exception, match="is not overwritten"):
        landing.land(
            table_source(spark, samples.source(range(5))).pages(0, 5), RUN_DATE
        )
    assert list_landing_files(landing)[name].read_text() == "[{"


@pytest.mark.parametrize("record_count", [0, 1, 999, 1000, 1001, 2000, 12_345])
def test_api_end_offset_matches_record_count(spark, record_count):
    assert HttpSource(spark, endpoint(record_count)).end_offset() == record_count


def test_failed_request_is_retried():
    statuses = iter([500, 200])
    assert endpoint(1, lambda offset, size: next(statuses)).request(0, 5) == (
        '[ {  "Number": 0 }]',
        1,
    )


@pytest.mark.parametrize("text", ['{"error": "busy"}', '[{"Number": 1}', "[1]"])
def test_malformed_response_raises_error(text):
    with pytest.raises(PageRequestError):
        endpoint(1, text=text).request(0, 1)


def test_incomplete_page_raises_error_instead_of_leaving_gap(spark):
    with pytest.raises(
        Exception, match="asked for 1000 records at offset 0 and got 10"
    ):
        HttpSource(spark, endpoint(10), connections=1).pages(0, 1000).collect()


def test_backfill_fills_gaps_and_is_idempotent(spark, landing):
    objects = [
        landing_object(
            "spending_data_0_10_2025-03-01.json", page(*samples.source(range(4)))
        ),
        landing_object("spending_data_10_2500_2025-03-01.json", "[{"),
        landing_object(
            "spending_data_2500_2502_2025-03-01.json",
            page(*samples.source(range(2500, 2502))),
        ),
    ]
    landing.put(frame(spark, "landed_files", objects))
    source = HttpSource(spark, endpoint(3000), connections=2)

    pages_df = backfill_gaps(source, landing, RUN_DATE).pages
    assert_same_rows(
        pages_df.drop("file_name"),
        [(4, 1004, 1000), (1004, 2004, 1000), (2004, 2500, 496)],
    )
    assert backfill_gaps(source, landing, NEXT_DAY).pages.count() == 0


def test_stream_resumes_from_checkpoint_and_replays_without_duplicates(spark, landing):
    follow_source(
        table_source(spark, samples.source(range(3500))),
        landing,
        RUN_DATE,
        pages_per_batch=2,
    )
    samples.remove_last_checkpoint_commit(f"{landing.uri}_stream")
    follow_source(
        table_source(spark, samples.source(range(4600))),
        landing,
        NEXT_DAY,
        pages_per_batch=1,
    )

    expected = [
        (0, 1000),
        (1000, 2000),
        (2000, 3000),
        (3000, 3500),
        (3500, 4500),
        (4500, 4600),
    ]
    assert_same_rows(
        read_landed_page_counts(landing).drop("file_name"),
        [(start, end, end - start) for start, end in expected],
    )


def test_stream_starts_from_last_batch_extract_offset(spark, landing):
    land_outstanding(
        table_source(spark, samples.source(range(1200))), landing, RUN_DATE
    )
    updated_source = table_source(spark, samples.source(range(2500)))
    follow_source(updated_source, landing, RUN_DATE)
    samples.remove_last_checkpoint_commit(f"{landing.uri}_stream")
    follow_source(updated_source, landing, NEXT_DAY)

    expected = [(0, 1000), (1000, 1200), (1200, 2200), (2200, 2500)]
    assert_same_rows(
        read_landed_page_counts(landing).select("start_offset", "end_offset"), expected
    )


def test_stream_skips_pages_landed_by_batch_extract_between_runs(spark, landing):
    for day, job in enumerate([follow_source, land_outstanding, follow_source], 1):
        job(
            table_source(spark, samples.source(range(1000 * day))),
            landing,
            RUN_DATE + dt.timedelta(days=day),
        )
    assert_same_rows(
        read_landed_page_counts(landing).select("start_offset", "end_offset"),
        [(0, 1000), (1000, 2000), (2000, 3000)],
    )


@pytest.mark.parametrize("is_archived", [True, False])
def test_object_key_is_never_landed_twice(spark, tmp_path, is_archived):
    objects_df = frame(
        spark,
        "landed_files",
        [landing_object("spending_data_0_2_2025-09-01.json", "[{")],
    )
    landing = LandingArea(
        spark, str(tmp_path), archive=Archive(objects_df) if is_archived else None
    )
    for _ in range(2):
        assert landing.put(objects_df).count() == 1
    source = table_source(spark, samples.source(range(2)))
    with pytest.raises(Exception, match="is not overwritten"):
        backfill_gaps(source, landing, RUN_DATE)

    backfill_gaps(source, landing, NEXT_DAY)
    names = sorted(Path(row["object_key"]).name for row in landing.listing().collect())
    assert names == [
        "spending_data_0_2_2025-09-01.json",
        "spending_data_0_2_2025-09-02.json",
    ]

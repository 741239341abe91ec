"""Compare incremental merges into a bucketed snapshot with deduplicating all rows at once."""

import random

import pytest

from spendloom.schema import YEARS
from spendloom.sources.snapshot import Snapshot, best_rows
from tests.comparing import assert_same_rows
from tests.samples import NAN, frame, published


@pytest.fixture
def snapshot(spark, tmp_path):
    return Snapshot(spark, str(tmp_path), rows_per_bucket=50)


def merge(snapshot, rows):
    return snapshot.merge(
        frame(snapshot.spark, "published_spending", rows), len(rows), snapshot.latest()
    )


def products(count, spending=5.0):
    return [
        published(f"Brand {i}", spending, year) for i in range(count) for year in YEARS
    ]


def test_incremental_merges_match_full_deduplication(spark, snapshot, either_size):
    rng, all_rows, history = random.Random(2), [], []
    brands = [None, *(f"Brand {i}" for i in range(150))]
    for batch_size in (200, 8, 0, 3, 2, 12, 600, 20):
        batch = [
            published(
                rng.choice(brands),
                rng.choice([None, NAN, 1.0, 2.0]),
                rng.choice(YEARS),
                total_claims=i,
            )
            for i in range(batch_size)
        ]
        all_rows += batch
        version = merge(snapshot, batch)
        expected = best_rows(frame(spark, "published_spending", all_rows)).collect()
        history.append((version, expected))
    assert snapshot.compact().notes["rows"] == len(expected)
    for version, rows in [*history, (snapshot.latest(), expected)]:
        assert_same_rows(snapshot.read(version), rows)
    assert [len(version.notes.get("delta_rows", ())) for version, _ in history] == [
        0,
        1,
        1,
        2,
        1,
        0,
        0,
        1,
    ]
    assert snapshot.latest().notes["buckets"] > snapshot.version(1).notes["buckets"] > 1


def test_small_batch_writes_delta_without_rewriting_buckets(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), rows_per_bucket=1000)
    first = merge(snapshot, products(20_000))
    second = merge(snapshot, products(1000, spending=6.0))
    assert len(first.parts) == 100 and set(first.parts) < set(second.parts)
    assert spark.read.parquet(*set(second.parts) - set(first.parts)).count() == 5000
    assert_same_rows(
        snapshot.read().groupBy("total_spending").count(), [(5.0, 95_000), (6.0, 5000)]
    )
    assert_same_rows(
        snapshot.read(first).groupBy("total_spending").count(), [(5.0, 100_000)]
    )


def test_compaction_rewrites_only_affected_bucket(snapshot):
    initial_version = merge(snapshot, products(40))
    merge(snapshot, [published("Brand 7", 6.0)])
    compacted_version = snapshot.compact()
    assert len(initial_version.parts) == len(compacted_version.parts) == 4
    assert len(set(initial_version.parts) & set(compacted_version.parts)) == 3


def test_changes_returns_inserted_and_updated_rows(snapshot):
    first = merge(snapshot, products(40))
    batch = [
        published("Brand 7", 6.0),
        published("Brand 8", 4.0),
        published("Brand 9", 5.0),
        published(None, None),
    ]
    second = merge(snapshot, batch)

    changes_df = snapshot.changes(first, second).select(
        "brand_name", "change", "previous_spending", "total_spending"
    )
    assert_same_rows(
        changes_df, [("Brand 7", "updated", 5.0, 6.0), (None, "inserted", None, None)]
    )
    assert snapshot.changes(second, second).isEmpty()
    assert (
        snapshot.changes(snapshot.version(0), first)
        .filter("change = 'inserted'")
        .count()
        == 200
    )


def test_changes_includes_appended_row_only_if_it_survives_deduplication(
    spark, snapshot
):
    first = merge(snapshot, products(2))
    appended_df = frame(
        spark,
        "published_spending",
        [published("Brand 0", 4.0), published("Brand 1", 6.0)],
    )
    changes_df = snapshot.changes(first, snapshot.append(appended_df, first))
    assert_same_rows(
        changes_df.select("brand_name", "change"), [("Brand 1", "updated")]
    )

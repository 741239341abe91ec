"""Tests for intermediate result storage and side effects on the caller's Spark session."""

import threading
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from spendloom.session import (
    default_settings,
    fixed_partition_count,
    session_with_defaults,
)
from spendloom.sources.storage import Folder
from spendloom.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    checkpoint_and_measure,
    run_concurrently,
    shared_folder,
)

PARTITIONS = "spark.sql.shuffle.partitions"
OPEN_COST = "spark.sql.files.openCostInBytes"


def test_checkpoint_writes_to_shared_folder(spark):
    existing_names = set(Folder(shared_folder(spark)).names())
    assert checkpoint(spark.range(3)).count() == 3
    assert set(Folder(shared_folder(spark)).names()) - existing_names


def test_shared_folder_uses_session_config(spark, tmp_path):
    session = Mock(
        conf={SHARED_FOLDER_SETTING: f"file://{tmp_path}/"},
        sparkContext=spark.sparkContext,
    )
    assert shared_folder(session).startswith(f"file:{tmp_path}/")
    assert shared_folder(session) == shared_folder(session)


def test_shared_folder_raises_on_cluster_when_unconfigured():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)


@pytest.mark.parametrize("count, expected", [(0, None), (5, 10)])
def test_collects_metrics_during_checkpoint(spark, count, expected):
    df, metrics = checkpoint_and_measure(
        spark.range(count).distinct(), total=F.sum("id")
    )
    assert (df.count(), metrics) == (count, {"total": expected})


def test_runs_steps_concurrently_and_propagates_exceptions(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(2), lambda: count_rows(1)) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_session_config_overrides_defaults(spark):
    original_conf = spark.conf.getAll
    defaults = {PARTITIONS: "77", OPEN_COST: "99"}
    expected = [original_conf[PARTITIONS], "99"]
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == expected
    assert [
        session_with_defaults(spark, defaults).conf.get(key) for key in defaults
    ] == expected
    assert spark.conf.getAll == original_conf


def test_fixed_partition_count_uses_session_config_or_falls_back_to_cores(spark):
    session = spark.newSession()
    session.conf.set(PARTITIONS, "13")
    assert fixed_partition_count(session) == 13

    session.conf.unset(PARTITIONS)
    for master, cores, expected in [
        ("local[6]", 6, 6),
        ("yarn", 2, 200),
        ("yarn", 4000, 4000),
    ]:
        context = Mock(master=master, defaultParallelism=cores)
        assert (
            fixed_partition_count(Mock(conf=session.conf, sparkContext=context))
            == expected
        )

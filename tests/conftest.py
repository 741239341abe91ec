import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spendloom.operators import groups, joins
from spendloom.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session that retries a failed task once, to mimic task retries on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("spendloom-tests", "local[*, 2]", settings)
    yield session
    session.stop()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable shuffle partition coalescing and automatic broadcast joins to get the plans used for large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch, many_tasks: None) -> None:
    """Force the code paths for very large data: treat small groups as hot keys and never broadcast a join side."""
    monkeypatch.setattr(groups, "HOT_GROUP_ROWS", 2)
    monkeypatch.setattr(groups, "HOT_GROUPS_PER_TASK", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture(params=["many_tasks", "as_if_huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def generated_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("odd"), **samples.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))

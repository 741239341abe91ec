"""Helpers for storing intermediate results in the shared ``spark.checkpoint.dir``, where they survive executor loss."""

import datetime as dt
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spendloom.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _is_child_of(uri: str, parent_dir: str) -> bool:
    """Return whether ``uri`` is a direct child of ``parent_dir``, which may be relative or have no scheme."""
    return posixpath.dirname(uri).endswith(urlsplit(parent_dir).path.rstrip("/"))


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not _is_child_of(current_dir, configured_dir):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendloom-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory name that is unique across runs and sorts chronologically."""
    return f"{prefix}-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and return them with truncated lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute ``aggregates`` over them in the same pass."""
    observation = Observation()
    rows = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return checkpoint(rows), observation.get


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can be pruned from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their Spark jobs can use otherwise idle cores.

    Returns the results in order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

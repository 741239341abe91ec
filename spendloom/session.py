"""Spark session helpers. Library functions use the caller's session and leave its state unchanged."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Call-site capture costs several JVM calls for each expression of a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for streaming state and cached layouts, which adaptive execution cannot resize.

    An explicit session setting takes precedence. Otherwise the core count is used, as Spark's default is too high for
    one machine and too low for a large cluster. On a cluster the default remains the lower bound, because some
    executors may not have started yet.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return shuffle_partitions
    return cores if is_local(spark) else max(cores, shuffle_partitions)


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def session_with_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark``, falling back to ``defaults`` for unset keys."""
    session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        if key.startswith(("fs.", "spark.hadoop.")) or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session of the same application. A union inherits the session of its left side."""
    empty_df = spark.sql(f"SELECT {', '.join(['NULL'] * len(df.columns))} LIMIT 0")
    return empty_df.toDF(*df.columns).union(df)

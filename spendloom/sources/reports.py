"""Job side outputs: quarantined rows for manual review and path lists for downstream consumers."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.sources.storage import Folder, qualify_path
from spendloom.sources.tables import write_and_measure
from spendloom.workspace import new_folder, unique_name

log = logging.getLogger(__name__)


def output_folder(spark: SparkSession, out: str | None, label: str) -> str:
    """Return ``out`` as a URI, or a new directory in the shared workspace if it is not set."""
    return qualify_path(spark, out) if out else new_folder(spark, label)


def run_folder(spark: SparkSession, out: str | None, label: str) -> str:
    """Return a unique output directory for one run, under ``out`` if set or else in the shared workspace."""
    return (
        f"{qualify_path(spark, out)}/{unique_name(label)}"
        if out
        else new_folder(spark, label)
    )


def write_quarantine(df: DataFrame, reports_dir: str, name: str) -> int:
    """Write ``df`` to the quarantine table ``reports_dir/name`` and return its row count, warning if it is nonzero."""
    row_count = write_and_measure(df, f"{reports_dir}/{name}")["row_count"]
    if row_count:
        log.warning(
            "%s: %d, set aside in %s/%s",
            name.replace("_", " "),
            row_count,
            reports_dir,
            name,
        )
    return row_count


def write_json_array(
    df: DataFrame, path: str, prefix: str = "[", suffix: str = "]"
) -> None:
    """Write a single column of distinct strings as part files that form one JSON array when concatenated in order.

    Each task writes its own partition, so the array can be any length. ``prefix`` and ``suffix`` enclose the elements.
    """

    def single_row_df(text: str) -> DataFrame:
        return df.sparkSession.range(0, 1, numPartitions=1).select(F.lit(text))

    df = df.toDF("value")
    first_row = df.first()
    json_value = F.regexp_replace(F.to_json(F.array("value")), r"\A\[|\]\z", "")
    if first_row is None:
        lines_df = single_row_df(prefix + suffix)
    else:
        head_df = (
            single_row_df(first_row["value"])
            .toDF("value")
            .select(F.concat(F.lit(prefix), json_value))
        )
        tail_df = df.filter(F.col("value") != first_row["value"]).select(
            F.concat(F.lit(","), json_value)
        )
        lines_df = head_df.union(tail_df).union(single_row_df(suffix))
    lines_df.write.text(path)


def read_json_array(
    path: str | None, spark: SparkSession | None = None
) -> Iterator[str]:
    """Read ``write_json_array`` output file by file, with newlines removed. Yields ``[]`` if ``path`` is None."""
    if path is None:
        return iter(["[]"])
    folder = Folder(path, spark)
    part_files = sorted(
        (int(name.split("-")[1]), name)
        for name in folder.names()
        if name.startswith("part-")
    )
    return (folder.read(name).decode().replace("\n", "") for _, name in part_files)

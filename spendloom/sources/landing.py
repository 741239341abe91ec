"""The landing area: a folder of immutable JSON pages in an object store or a shared file system.

Files are listed, read and written on the executors, and the set of files to read is itself a DataFrame. Path lists
are never collected to the driver.
"""

import copy
import datetime as dt
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched, pairwise
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.object_keys import PAGE_FOLDER, PAGE_STEM, page_name
from spendloom.operators.joins import lookup
from spendloom.session import default_settings
from spendloom.sources.archive import LISTING_COLUMNS, Archive
from spendloom.sources.pages import filter_page_files
from spendloom.sources.storage import Folder, qualify_path
from spendloom.sources.tables import SCHEMAS
from spendloom.workspace import checkpoint, checkpoint_and_measure, empty_dataframe

RECEIPT_SCHEMA = (
    "file_name string, start_offset bigint, end_offset bigint, record_count bigint"
)

_FILE_SCHEMA = "landed_at timestamp_ntz, size_bytes bigint, stored_name string NOT NULL"
_FILE_COLUMNS = ["landed_at", "size_bytes", "stored_name"]
_ESCAPES = {"%": "%25", "/": "%2F", ":": "%3A", "\0": "%00"}
_BYTES_PER_TASK = 128 * 2**20
_BODIES_PER_BATCH = 16
_MAX_NAME_RANGES = 900
_NAMES_PER_BATCH = 10_000
# A page is about 2 MB. By default, a task that assembles pages buffers 128 of them in memory that cannot spill.
_LOW_MEMORY_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


class LandingArea:
    """The objects under ``root`` with the key prefix ``folder``, plus any that were moved to the ``archive``.

    An ``inventory`` is the object store's inventory report, with the ``LISTING_COLUMNS``. If given, no job lists the
    folder; files newer than the report are not visible until the next one, unless this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str = PAGE_FOLDER,
        archive: Archive | None = None,
        inventory: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.folder = f"{folder.strip('/')}/"
        self.uri = f"{self.root}/{folder.strip('/')}"
        self.archive = archive
        self.has_inventory = inventory is not None
        self._files = Folder(self.uri, spark)
        self._known_files = None
        if self.has_inventory:
            name = F.substr("object_key", F.lit(len(self.folder) + 1))
            files = inventory.filter(
                F.col("object_key").startswith(self.folder)
                & ~F.col("object_key").endswith("/")
            )
            self._known_files = files.select(
                "landed_at", "size_bytes", name.alias("stored_name")
            )

    def listed_once(self) -> Self:
        """Return a copy with a cached listing for multi-step runs. Only the copy's own writes update the listing."""
        area = copy.copy(self)
        if self._known_files is None:
            area._known_files = (
                checkpoint(self._scan_folder())
                if self._files.exists()
                else self._scan_folder()
            )
        return area

    def paths(self, files: DataFrame) -> DataFrame:
        """Return the full path for each ``object_key``."""
        return files.select(
            F.concat(F.lit(f"{self.root}/"), "object_key").alias("path")
        )

    def stored_name(self, key: Column) -> Column:
        """Escape a key into a file name that is valid on every file system and that Spark does not treat as hidden."""
        name = F.substr(key, F.lit(len(self.folder) + 1))
        for character, escape in _ESCAPES.items():
            name = F.replace(name, F.lit(character), F.lit(escape))
        return F.regexp_replace(name, r"\A(?=[._])", "%")

    def object_key(self, stored_name: Column) -> Column:
        """Convert a file name back to its object key. The inverse of ``stored_name``."""
        name = F.regexp_replace(stored_name, r"\A%(?=[._])", "")
        for character, escape in reversed(_ESCAPES.items()):
            name = F.replace(name, F.lit(escape), F.lit(character))
        return F.concat(F.lit(self.folder), name)

    def listing(self) -> DataFrame:
        """Return each object's ``LISTING_COLUMNS`` and ``stored_name`` (null if archived). No content is read."""
        files = self._list_folder()
        return (
            files.unionByName(self.archive.listing(), allowMissingColumns=True)
            if self.archive
            else files
        )

    def read(self, files: DataFrame) -> DataFrame:
        """Read the ``LISTING_COLUMNS`` and ``body`` for the given listing rows. No other file is opened.

        The set of files is materialized by this call. The body is null for files that are not valid UTF-8.
        """
        contents = self._read_folder(files.filter("stored_name IS NOT NULL"))
        return (
            contents.unionByName(self.archive.read(files.filter("stored_name IS NULL")))
            if self.archive
            else contents
        )

    def pages(self) -> DataFrame:
        """Read every page file, with the same output as ``read``."""
        contents = self._read_folder(
            filter_page_files(self._list_folder(), self.folder)
        )
        return (
            contents.unionByName(filter_page_files(self.archive.objects, self.folder))
            if self.archive
            else contents
        )

    def put(self, objects: DataFrame, key_suffix: str = "") -> DataFrame:
        """Write each ``body`` under its ``object_key`` and return the rows with ``stored_name`` instead of ``body``.

        Keys outside this area are skipped. Writes are idempotent: a key already in the folder or archive is not
        rewritten if its content matches, and raises an error if it differs. ``key_suffix`` narrows the archive
        lookup, and every key must end with it.
        """
        folder = self._files

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, body in zip(batch["stored_name"].to_pylist(), batch["body"]):
                    if name is not None:
                        folder.create_or_confirm(name, body.as_buffer().to_pybytes())
                yield batch.drop_columns("body")

        key = F.col("object_key")
        in_folder = objects.filter(key.startswith(self.folder) & (key != self.folder))
        to_write = in_folder.withColumns(
            {
                "stored_name": self.stored_name(key),
                "stored_bytes": F.octet_length("body"),
            }
        )
        with default_settings(objects.sparkSession, _LOW_MEMORY_SETTINGS):
            to_write = (
                self._unless_archived(to_write, key_suffix)
                if self.archive
                else to_write
            )
            stored = checkpoint(
                to_write.mapInArrow(write_files, to_write.drop("body").schema)
            )
        if self._known_files is not None:
            now = F.lit(dt.datetime.now(dt.UTC).isoformat()).cast("timestamp_ntz")
            written_files = stored.filter("stored_name IS NOT NULL").select(
                now, "stored_bytes", "stored_name"
            )
            untouched_files = self._known_files.join(
                written_files, "stored_name", "left_anti"
            )
            self._known_files = untouched_files.select(*_FILE_COLUMNS).union(
                written_files
            )
        return stored.drop("stored_bytes")

    def land(self, pages: DataFrame, run_date: dt.date) -> DataFrame:
        """Write each page to a file named by its offset range and ``run_date``; return ``RECEIPT_SCHEMA`` rows."""
        name = page_name(F.col("start_offset"), F.col("end_offset"), run_date)
        objects = pages.withColumns(
            {"file_name": name, "object_key": F.concat(F.lit(self.folder), name)}
        )
        return self.put(objects, f"{run_date}.json").select(
            "file_name", "start_offset", "end_offset", "record_count"
        )

    def _unless_archived(self, objects: DataFrame, key_suffix: str) -> DataFrame:
        """Set ``stored_name`` to null for already archived objects, after verifying that their checksums match."""
        candidates = self.archive.listing().filter(
            F.col("object_key").endswith(key_suffix)
        )
        if not candidates.count():
            return objects
        objects = checkpoint(objects)
        archived = self.archive.read(
            candidates.join(objects, "object_key", "left_semi")
        )
        objects = lookup(
            objects,
            archived.select("object_key", F.sha2("body", 256).alias("archived")),
            ["object_key"],
        )
        if (
            conflict := objects.filter(F.col("archived") != F.sha2("body", 256))
            .select("object_key")
            .first()
        ):
            raise FileExistsError(
                f"{conflict[0]} is in the archive with other content and is not overwritten"
            )
        return objects.withColumn(
            "stored_name", F.when(F.isnull("archived"), F.col("stored_name"))
        ).drop("archived")

    def _list_folder(self) -> DataFrame:
        files = self._scan_folder() if self._known_files is None else self._known_files
        return files.select(
            self.object_key(F.col("stored_name")).alias("object_key"), "*"
        )

    def _scan_folder(self) -> DataFrame:
        """List the folder, streaming one range of file names per task.

        Ranges are split on the leading digits of the page offset; the first and last are open-ended.
        """
        folder = self._files
        if not folder.exists():
            return empty_dataframe(self.spark, _FILE_SCHEMA)
        num_tasks = (
            min(self.spark.sparkContext.defaultParallelism, _MAX_NAME_RANGES)
            if folder.lists_in_ranges
            else 1
        )
        ranges = list(
            pairwise(
                [
                    "",
                    *(
                        f"{PAGE_STEM}{100 + 900 * task // num_tasks}"
                        for task in range(1, num_tasks)
                    ),
                    None,
                ]
            )
        )

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task_ranges = (
                ranges[task] for batch in batches for task in batch["id"].to_pylist()
            )
            files = (file for bounds in task_ranges for file in folder.files(*bounds))
            for names, times, sizes in (
                zip(*chunk) for chunk in batched(files, _NAMES_PER_BATCH)
            ):
                times = [time.astimezone(dt.UTC).replace(tzinfo=None) for time in times]
                yield pa.record_batch([times, sizes, names], _FILE_COLUMNS)

        # The shuffle rebalances skewed ranges and gives Spark row count statistics.
        return (
            self.spark.range(0, num_tasks, 1, num_tasks)
            .mapInArrow(list_files, _FILE_SCHEMA)
            .repartition("stored_name")
        )

    def _read_folder(self, files: DataFrame) -> DataFrame:
        folder = self._files
        if not folder.exists():
            return empty_dataframe(self.spark, SCHEMAS["landed_files"])

        def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(_BODIES_PER_BATCH) as pool:
                for batch in batches:
                    for start in range(0, len(batch), _BODIES_PER_BATCH):
                        chunk = batch.slice(start, _BODIES_PER_BATCH)
                        bodies = list(
                            pool.map(folder.read, chunk["stored_name"].to_pylist())
                        )
                        yield chunk.append_column("body", pa.array(bodies, pa.binary()))

        files, metrics = checkpoint_and_measure(
            files.select(*LISTING_COLUMNS, "stored_name"),
            files=F.count("*"),
            bytes=F.zeroifnull(F.sum("size_bytes")),
        )
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(metrics["bytes"] / _BYTES_PER_TASK),
            min(cores, metrics["files"]),
            1,
        )
        repartitioned = files.repartition(num_tasks, "stored_name")
        contents = repartitioned.mapInArrow(
            read_bodies, f"object_key string, {_FILE_SCHEMA}, body binary"
        )
        return contents.select(
            *LISTING_COLUMNS,
            F.try_validate_utf8(F.col("body").cast("string")).alias("body"),
        )


class ExtractJournal:
    """Tracks the offset ranges that extracts started and finished, using empty marker files beside a landing area.

    Pages land in parallel, so an interrupted extract can leave gaps below the highest landed offset. The markers tell
    the next extract which range to backfill before it continues.
    """

    def __init__(self, landing: LandingArea):
        self._markers = Folder(f"{landing.uri}_extracts", landing.spark)

    def started(self) -> set[tuple[int, int]]:
        """Return the start and stop offsets of every started range, finished or not."""
        return self._spans(".started")

    def unfinished(self) -> list[tuple[int, int]]:
        """Return the unfinished ranges, which may have gaps, in ascending order."""
        return sorted(self.started() - self._spans(".finished"))

    @contextmanager
    def extracting(self, start: int, stop: int) -> Iterator[None]:
        """Mark the range as started, then as finished if the block exits without an error."""
        self._markers.create_or_confirm(f"{start}_{stop}.started", b"")
        yield
        self._markers.create_or_confirm(f"{start}_{stop}.finished", b"")

    def _spans(self, suffix: str) -> set[tuple[int, int]]:
        bounds = (
            name.removesuffix(suffix).split("_")
            for name in self._markers.names()
            if name.endswith(suffix)
        )
        return {(int(start), int(stop)) for start, stop in bounds}

"""Streaming version of the landing job, which tracks progress by source offset."""

import datetime as dt
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from spendloom.functions.object_keys import (
    file_name,
    parse_end_offset,
    parse_start_offset,
)
from spendloom.jobs.extract import (
    TABLES_RUN_DATE,
    find_resume_offset,
    land_offset_range,
)
from spendloom.sources.landing import ExtractJournal, LandingArea
from spendloom.sources.paged import PAGE_SIZE, PagedSource, TableSource
from spendloom.sources.pages import with_record_count
from spendloom.sources.reports import output_folder
from spendloom.sources.storage import Folder
from spendloom.sources.tables import read_table
from spendloom.streaming.running import REPLAY_BATCHES

PAGES_PER_BATCH = 10_000


class OffsetCursor(DataSource):
    """Streaming source that emits one range of up to ``step`` offsets per micro-batch, from ``first`` to ``until``."""

    @classmethod
    def name(cls) -> str:
        return "offset_cursor"

    def schema(self) -> str:
        return "start bigint, stop bigint"

    def streamReader(self, schema: str) -> DataSourceStreamReader:
        return _CursorReader(
            *(int(self.options[name]) for name in ("first", "step", "until"))
        )


class _CursorReader(DataSourceStreamReader):
    def __init__(self, first: int, step: int, until: int):
        self._first = first
        self._step = step
        self._until = until
        self._reached = first

    def initialOffset(self) -> dict:
        return {"offset": self._first}

    def latestOffset(self) -> dict:
        self._reached = max(self._reached, min(self._reached + self._step, self._until))
        return {"offset": self._reached}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # On restart, Spark replans the last micro-batch first, which lets the reader recover its current offset.
        self._reached = max(self._reached, end["offset"])
        return [InputPartition((start["offset"], end["offset"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, int]]:
        yield partition.value


def follow_source(
    source: PagedSource,
    landing: LandingArea,
    run_date: dt.date,
    pages_per_batch: int = PAGES_PER_BATCH,
    until: int | None = None,
) -> None:
    """Land pages in micro-batches from the committed offset to ``until`` or the source's current end, then stop.

    Each run first completes any interrupted ranges, then skips offsets that were already landed, either by a batch
    now being replayed or by an extract job that ran in the meantime.
    """
    spark = landing.spark
    pending_ranges = ExtractJournal(landing).unfinished()
    for start, stop in pending_ranges:
        land_offset_range(source, landing, start, stop, run_date)
    resume_offset = max(
        [find_resume_offset(landing), *(stop for _, stop in pending_ranges)]
    )

    def land_batch(batch_df: DataFrame, _: int) -> None:
        start, stop = batch_df.first()
        if stop > resume_offset:
            land_offset_range(
                source, landing, max(start, resume_offset), stop, run_date
            )

    spark.dataSource.register(OffsetCursor)
    reader = spark.readStream.format(OffsetCursor.name()).options(
        # Persist the initial offset because Spark requests it again when replaying batch 0.
        first=Folder(f"{landing.uri}_stream/start", spark).noted_once(
            "offset", lambda: resume_offset
        ),
        step=pages_per_batch * PAGE_SIZE,
        until=source.end_offset() if until is None else until,
    )
    query = (
        reader.load()
        .writeStream.foreachBatch(land_batch)
        .start(checkpointLocation=f"{landing.uri}_stream")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_landed_page_counts(landing: LandingArea) -> DataFrame:
    """Return each landed page file with the offset range parsed from its name and its actual record count."""
    object_key = F.col("object_key")
    return with_record_count(landing.pages()).select(
        file_name(object_key).alias("file_name"),
        parse_start_offset(object_key).alias("start_offset"),
        parse_end_offset(object_key).alias("end_offset"),
        "record_count",
    )


def stream_source_landing(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    run_date: dt.date = TABLES_RUN_DATE,
) -> DataFrame:
    """Stream the entire source into an empty landing area, restarting once, and list the landed files."""
    source = TableSource(read_table(spark, tables_dir, "source_records"))
    landing = LandingArea(spark, output_folder(spark, out, "landing"))
    end_offset = source.end_offset()
    pages_per_batch = max(1, math.ceil(end_offset / PAGE_SIZE / REPLAY_BATCHES))
    for until in (min(pages_per_batch * PAGE_SIZE, end_offset), end_offset):
        follow_source(source, landing, run_date, pages_per_batch, until)
    return read_landed_page_counts(landing)

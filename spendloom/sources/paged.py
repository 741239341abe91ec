"""Sources of wide records with offset-based pagination. Pages are fetched in parallel on the executors."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.joins import JoinSide
from spendloom.sources.pages import record_to_json

# Maximum number of records that the source returns per request.
PAGE_SIZE = 1000
PAGE_SCHEMA = "start_offset bigint, end_offset bigint, record_count bigint, body string"


class PageRequestError(RuntimeError):
    """Raised when the source fails to return the requested page."""


class PagedSource(Protocol):
    """A paginated record source. Pages follow ``PAGE_SCHEMA``, and empty pages are omitted."""

    def end_offset(self) -> int:
        """Return the offset after the last record, or 0 if the source is empty."""

    def offsets(self) -> DataFrame:
        """Return the ``row_offset`` of every record."""

    def pages(self, start: int, stop: int, skip: DataFrame | None = None) -> DataFrame:
        """Fetch one page per ``PAGE_SIZE`` offsets from ``start`` to ``stop``, excluding start offsets in ``skip``."""

    def fetch(self, ranges: DataFrame) -> DataFrame:
        """Fetch one page for each range of at most ``PAGE_SIZE`` offsets."""


def _exclude_pages(pages: DataFrame, skip: DataFrame | None) -> DataFrame:
    return (
        pages
        if skip is None
        else pages.join(JoinSide.of(skip).hinted(), "start_offset", "left_anti")
    )


@dataclass(frozen=True)
class TableSource:
    """A source backed by a table of wide records with a ``row_offset``, such as a bulk download.

    Offsets may have gaps of any size. All requested pages are served by a single filtered scan.
    """

    records: DataFrame

    def end_offset(self) -> int:
        return self.records.agg(F.zeroifnull(F.max("row_offset") + 1)).first()[0]

    def offsets(self) -> DataFrame:
        return self.records.select("row_offset")

    def pages(self, start: int, stop: int, skip: DataFrame | None = None) -> DataFrame:
        offset = F.col("row_offset")
        requested_records = self.records.filter((offset >= start) & (offset < stop))
        paged_records = requested_records.withColumn(
            "start_offset", offset - (offset - start) % PAGE_SIZE
        )
        return self._assemble(_exclude_pages(paged_records, skip))

    def fetch(self, ranges: DataFrame) -> DataFrame:
        requested_offsets = ranges.selectExpr(
            "start_offset",
            "explode(sequence(start_offset, end_offset - 1)) AS row_offset",
        )
        return self._assemble(
            self.records.join(JoinSide.of(requested_offsets).hinted(), "row_offset")
        )

    @staticmethod
    def _assemble(paged_records: DataFrame) -> DataFrame:
        """Aggregate records into JSON pages. Offsets are unique, so no group exceeds ``PAGE_SIZE`` records."""
        json_records = paged_records.select(
            "start_offset", "row_offset", record_to_json().alias("text")
        )
        sorted_records = F.sort_array(F.collect_list(F.struct("row_offset", "text")))[
            "text"
        ]
        return json_records.groupBy("start_offset").agg(
            (F.max("row_offset") + 1).alias("end_offset"),
            F.count("*").alias("record_count"),
            F.concat(F.lit("["), F.concat_ws(",", sorted_records), F.lit("]")).alias(
                "body"
            ),
        )


@dataclass(frozen=True)
class Endpoint:
    """An HTTP API that responds to ``?offset=..&size=..`` with a JSON array of the records at consecutive offsets."""

    url: str
    attempts: int = 3
    backoff_seconds: float = 2.0
    timeout_seconds: float = 120.0
    opener: Callable = urlopen

    def request(self, offset: int, size: int) -> tuple[str, int]:
        """Return a page's single-line JSON and record count. Raise ``PageRequestError`` once retries are exhausted."""
        url = f"{self.url}{'&' if '?' in self.url else '?'}{urlencode({'offset': offset, 'size': size})}"
        for attempt in range(1, self.attempts + 1):
            try:
                return self._get(url)
            except (OSError, HTTPException, ValueError) as error:
                if attempt == self.attempts:
                    raise PageRequestError(
                        f"request for {size} records at offset {offset} failed: {error}"
                    ) from error
                time.sleep(self.backoff_seconds * attempt)

    def _get(self, url: str) -> tuple[str, int]:
        with self.opener(url, timeout=self.timeout_seconds) as response:
            if response.status != 200:
                raise OSError(f"HTTP status {response.status}")
            text = response.read().decode("utf-8-sig")
        records = json.loads(text)
        if not isinstance(records, list) or not all(
            isinstance(record, dict) for record in records
        ):
            raise ValueError("the answer is not a JSON array of records")
        # Valid JSON only allows raw line breaks between tokens, so they are safe to strip.
        return text.replace("\r", "").replace("\n", ""), len(records)


@dataclass(frozen=True)
class HttpSource:
    """Reads an ``Endpoint`` with at most ``connections`` concurrent requests. Undeclared fields are preserved."""

    spark: SparkSession
    endpoint: Endpoint
    connections: int = 16

    def end_offset(self) -> int:
        """Find the end offset by exponential then binary search, using single-record requests."""

        def has_record(offset: int) -> bool:
            return self.endpoint.request(offset, 1)[1] > 0

        low, high = 0, PAGE_SIZE
        while has_record(high):
            low, high = high + 1, 2 * high
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if has_record(middle) else (low, middle)
        return low

    def offsets(self) -> DataFrame:
        return self.spark.range(self.end_offset()).toDF("row_offset")

    def pages(self, start: int, stop: int, skip: DataFrame | None = None) -> DataFrame:
        start_offsets = self.spark.range(start, stop, PAGE_SIZE)
        ranges = start_offsets.selectExpr(
            "id AS start_offset", f"least(id + {PAGE_SIZE}, {stop}) AS end_offset"
        )
        return self.fetch(_exclude_pages(ranges, skip))

    def fetch(self, ranges: DataFrame) -> DataFrame:
        endpoint = self.endpoint

        def request_pages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for page in batch.to_pylist():
                    offset = page["start_offset"]
                    size = page["end_offset"] - page["start_offset"]
                    body, count = endpoint.request(offset, size)
                    if count != size:
                        raise PageRequestError(
                            f"asked for {size} records at offset {offset} and got {count}"
                        )
                    yield pa.RecordBatch.from_pylist(
                        [page | {"record_count": count, "body": body}]
                    )

        requests = ranges.select("start_offset", "end_offset").repartition(
            self.connections, "start_offset"
        )
        return requests.mapInArrow(request_pages, PAGE_SCHEMA)

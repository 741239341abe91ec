"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and becomes visible once a small version file referencing it is committed. Data is
never overwritten, so failed writes do not affect readers and older versions stay readable until they expire. Version
files store table-owned paths relative to the table root, so the table can be copied or moved.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendloom.sources.storage import Folder, qualify_path, resolve_path
from spendloom.sources.tables import parquet_writer
from spendloom.workspace import empty_dataframe, unique_name


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first; the job must be retried against the new version."""


class ExpiredVersionError(LookupError):
    """The version has expired, so some or all of its data may have been deleted."""


@dataclass(frozen=True)
class Version:
    """A table version's Parquet directories and commit metadata. Version 0 is the empty table before any write."""

    number: int = 0
    parts: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


def read_parts(
    spark: SparkSession, schema: str | StructType, parts: Sequence[str]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*parts)
        if parts
        else empty_dataframe(spark, schema)
    )


class VersionedTable:
    """A table under ``root`` with optimistic concurrency: writers pass their parent version to prevent lost updates."""

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.schema = schema
        self._folder = Folder(self.root, spark)
        self._expiries = Folder(f"{self.root}/expired_below", spark)
        self._latest_seen = 0
        self._written: set[str] = set()

    def latest(self) -> Version:
        """Return the latest committed version."""
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        """Load a version by number, raising an error if it does not exist."""
        if not number:
            return Version()
        payload = json.loads(self._folder.read(self._name(number)))
        return Version(
            number,
            [resolve_path(self.root, part) for part in payload["parts"]],
            payload["notes"],
        )

    def versions(self, after: int = 0) -> list[Version]:
        """Return the versions newer than ``after``, oldest first. Expired versions are included for their metadata."""
        return [
            self.version(number)
            for number in range(after + 1, self._latest_number() + 1)
        ]

    def last_noted(self, key: str, default: Any = None) -> Any:
        """Return the most recent metadata value for ``key``. Later commits by other writers may not include it."""
        versions = map(self.version, range(self._latest_number(), 0, -1))
        return next(
            (version.notes[key] for version in versions if key in version.notes),
            default,
        )

    def is_expired(self, version: Version) -> bool:
        return 0 < version.number < self._oldest_retained()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (the latest by default)."""
        if version and self.is_expired(version):
            raise ExpiredVersionError(
                f"version {version.number} of {self.root} has expired"
            )
        return read_parts(self.spark, self.schema, (version or self.latest()).parts)

    def adopt(self, path: str) -> Version:
        """Register existing Parquet data as the first version without copying or modifying it. Idempotent."""
        first = Version(1, [qualify_path(self.spark, path)])
        return (
            first
            if self._latest_number() and self.version(1) == first
            else self.commit(first.parts, Version())
        )

    def adopted(self) -> DataFrame:
        """Read the external data registered by ``adopt``, which is unaffected by expiration."""
        first = self.version(min(self._latest_number(), 1))
        return read_parts(
            self.spark,
            self.schema,
            [part for part in first.parts if not self._is_own(part)],
        )

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions and release the directories no retained version references.

        Only directories written by this instance are deleted. Those from earlier runs are returned for cleanup with
        external storage tools. The expiration is recorded first, so an interruption never leaves a version partially
        readable, and a rerun resumes the cleanup.
        """
        if keep < 1:
            raise ValueError("the current version cannot be expired")
        versions = self.versions()
        cutoff = max(len(versions) - keep + 1, self._oldest_retained())
        self._expiries.create_or_confirm(str(cutoff), b"")
        retained = {
            part for version in versions[cutoff - 1 :] for part in version.parts
        }
        stale = {
            part
            for version in versions[: cutoff - 1]
            for part in version.parts
            if self._is_own(part)
        } - retained
        for part in self._written & stale:
            self._folder.remove(self._relative(part))
        return sorted(
            part for part in stale if self._folder.exists(self._relative(part))
        )

    def replace(self, rows: DataFrame, parent: Version, **metadata: Any) -> Version:
        """Commit a version that replaces the table's contents with ``rows``."""
        return self.commit([self.write_part(rows)], parent, **metadata)

    def append(self, rows: DataFrame, parent: Version, **metadata: Any) -> Version:
        """Commit a version that appends ``rows`` to ``parent`` without rewriting existing files."""
        return self.commit([*parent.parts, self.write_part(rows)], parent, **metadata)

    def new_part(self) -> str:
        """Return a unique data directory path, invisible to readers until a version references it."""
        return f"{self.root}/data/{unique_name('part')}"

    def write_part(self, rows: DataFrame) -> str:
        """Write ``rows`` to a ``new_part`` and return its path."""
        part = self.new_part()
        parquet_writer(rows).save(part)
        self._written.add(part)
        return part

    def commit(self, parts: Sequence[str], parent: Version, **metadata: Any) -> Version:
        """Commit already written ``parts`` as the next version after ``parent``."""
        version = Version(parent.number + 1, list(parts), metadata)
        payload = vars(version) | {"parts": [self._relative(part) for part in parts]}
        try:
            self._folder.create(
                self._name(version.number), json.dumps(payload).encode()
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.root} already has a version {version.number}"
            ) from None
        return version

    @staticmethod
    def _name(number: int) -> str:
        return f"versions/{number:010d}.json"

    def _is_own(self, part: str) -> bool:
        return part.startswith(f"{self.root}/data/part-")

    def _relative(self, part: str) -> str:
        return part.removeprefix(f"{self.root}/") if self._is_own(part) else part

    def _oldest_retained(self) -> int:
        return max(map(int, self._expiries.names()), default=1)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search from the last one seen. Relies on contiguous numbering."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(self._name(number))

        low, step = self._latest_seen, 1
        while not is_missing(low + step):
            low, step = low + step, 2 * step
        self._latest_seen = low + bisect_left(
            range(low + 1, low + step), True, key=is_missing
        )
        return self._latest_seen


def publish(rows: DataFrame, root: str) -> DataFrame:
    """Commit ``rows`` as the next version of the table under ``root`` and read them back."""
    table = VersionedTable(rows.sparkSession, root, rows.schema)
    return table.read(table.replace(rows, table.latest()))

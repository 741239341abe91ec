"""Data lake storage layout shared by the jobs."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.object_keys import PAGE_FOLDER
from spendloom.jobs.manifest import rewrite_manifest
from spendloom.schema import PUBLISHED_SCHEMA
from spendloom.sources.archive import LISTING_SCHEMA, Archive
from spendloom.sources.landing import LandingArea
from spendloom.sources.manifests import (
    listed_files,
    manifest_table,
    quarantine_unreadable_manifests,
)
from spendloom.sources.reports import output_folder
from spendloom.sources.snapshot import Snapshot
from spendloom.sources.storage import qualify_path
from spendloom.sources.tables import read_table, table_path
from spendloom.sources.versioned import VersionedTable
from spendloom.workspace import unique_name


@dataclass(frozen=True)
class Lake:
    """A data lake's landing area, published snapshot, processed-file manifest and per-run report folders.

    ``unreadable`` and ``retracted`` list the files excluded from loads. ``exports`` holds plain copies of the
    snapshot for downstream consumers.
    """

    landing: LandingArea
    snapshot: Snapshot
    manifest: VersionedTable
    unreadable: VersionedTable
    retracted: VersionedTable
    exports: VersionedTable
    reports: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        page_folder: str = PAGE_FOLDER,
        archive: Archive | None = None,
        inventory: DataFrame | None = None,
    ) -> Self:
        """Return a lake with the standard layout under ``root``, such as a bucket. The paths need not exist yet."""
        root = qualify_path(spark, root)
        return cls(
            LandingArea(spark, root, page_folder, archive, inventory),
            Snapshot(spark, f"{root}/snapshot"),
            manifest_table(spark, f"{root}/manifest"),
            VersionedTable(spark, f"{root}/unreadable", LISTING_SCHEMA),
            VersionedTable(spark, f"{root}/retracted", "object_key string"),
            VersionedTable(spark, f"{root}/exports", PUBLISHED_SCHEMA),
            f"{root}/reports",
        )

    @classmethod
    def over_landed_files(
        cls, spark: SparkSession, tables_dir: str, root: str | None = None
    ) -> Self:
        """Return a lake that uses ``landed_files`` in ``tables_dir`` as its archive and writes under ``root``."""
        archive = Archive(read_table(spark, tables_dir, "landed_files"))
        return cls.at(spark, output_folder(spark, root, "lake"), archive=archive)

    @classmethod
    def over_tables(
        cls,
        spark: SparkSession,
        tables_dir: str,
        root: str | None = None,
        published: str = "published_spending",
    ) -> Self:
        """Like ``over_landed_files``, but bootstrap a new lake from the folder's ``published`` table and manifests."""
        lake = cls.over_landed_files(spark, tables_dir, root)
        if not lake.snapshot.latest().number:
            lake.take_over(
                table_path(tables_dir, published),
                read_table(spark, tables_dir, "manifest_versions"),
            )
        return lake

    def take_over(self, published_path: str, saved_manifests: DataFrame) -> None:
        """Bootstrap the lake from an existing Parquet table and the JSON manifests listing its source files."""
        if self.snapshot.latest().number:
            raise ValueError(
                f"{self.snapshot.root} has been published to already and cannot take over another table"
            )
        quarantine_unreadable_manifests(
            saved_manifests, self.new_report_folder("take-over")
        )
        rewrite_manifest(self.manifest, listed_files(saved_manifests))
        self.snapshot.adopt(published_path)

    def listed_once(self) -> Self:
        """Return a copy of this lake that caches the landing area listing for reuse across a run's steps."""
        return replace(self, landing=self.landing.listed_once())

    def new_report_folder(self, label: str) -> str:
        """Return a unique folder path for one run's reports."""
        return f"{self.reports}/{unique_name(label)}"

"""Export a lake for downstream consumers: its current state to fixed paths, or its data to a tables folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs.lake import Lake
from spendloom.jobs.load import load_new_files, mark_published_files
from spendloom.sources.manifests import write_saved_manifest
from spendloom.sources.reports import read_json_array
from spendloom.sources.storage import Folder, qualify_path
from spendloom.sources.tables import parquet_writer, table_path
from spendloom.workspace import new_folder, unique_name


class Export:
    """Exports the snapshot to ``table`` as plain Parquet and the manifest to ``manifest`` as a single JSON file.

    The manifest lists full paths under ``store_root``, which defaults to the lake root. On a mounted file system,
    ``table`` is a symlink that is swapped atomically between complete copies. Object stores have no symlinks, so
    finished files are moved in alongside the old ones, which are then deleted if this instance wrote them. Files
    from an earlier run are never deleted; the export fails if it finds any.
    """

    def __init__(
        self, lake: Lake, table_dir: str, manifest: str, store_root: str | None = None
    ):
        self.lake, self.spark = lake, lake.snapshot.spark
        self.table = qualify_path(self.spark, table_dir)
        self.store_root = store_root or lake.landing.root
        manifest_folder, self._manifest_name = posixpath.split(
            qualify_path(self.spark, manifest)
        )
        self._folder, self._manifest_folder = Folder(self.table, self.spark), Folder(
            manifest_folder, self.spark
        )
        self._written: set[str] = set()

    def publish(self) -> None:
        """Export the table, then the manifest, so the manifest never lists a file whose rows are not yet exported."""
        mark_published_files(self.lake)
        processed_files = self.lake.manifest.read()
        snapshot_df = self.lake.snapshot.read()
        if self._folder.has_links:
            self._link_to_copy(snapshot_df)
        else:
            self._write_in_place(snapshot_df)
        staging_dir = new_folder(self.spark, "manifest")
        write_saved_manifest(processed_files, self.store_root, staging_dir)
        self._manifest_folder.rewrite(
            self._manifest_name,
            map(str.encode, read_json_array(staging_dir, self.spark)),
        )

    def _link_to_copy(self, df: DataFrame) -> None:
        exports = self.lake.exports
        [export_path] = exports.replace(df, exports.latest()).parts
        self._folder.link_to(Folder(export_path, self.spark))
        exports.expire(keep=1)

    def _write_in_place(self, df: DataFrame) -> None:
        if _list_data_files(self._folder) - self._written:
            raise FileExistsError(
                f"{self.table} holds files that this run did not write; clear it and export again"
            )
        staging_dir = f"_{unique_name('export')}"
        parquet_writer(df).save(f"{self.table}/{staging_dir}")
        old_files, self._written = self._written, _list_data_files(
            Folder(f"{self.table}/{staging_dir}", self.spark)
        )
        for name in self._written:
            self._folder.rename(f"{staging_dir}/{name}", name)
        for name in (*old_files, staging_dir):
            self._folder.remove(name)


def _list_data_files(folder: Folder) -> set[str]:
    return {name for name in folder.names() if not name.startswith(("_", "."))}


def export_tables(lake: Lake, tables_dir: str) -> None:
    """Write the landing area as ``landed_files`` and the snapshot as ``published_spending`` to a new folder.

    The folder can be used to run reports by name, and its pages can back an ``Archive``. Files that are not valid
    UTF-8 get an empty body, so they still count as unreadable. The lake is not modified.
    """
    landed_files = lake.landing.read(lake.landing.listing()).fillna({"body": ""})
    parquet_writer(landed_files.sortWithinPartitions("object_key")).save(
        table_path(tables_dir, "landed_files")
    )
    parquet_writer(lake.snapshot.read()).save(
        table_path(tables_dir, "published_spending")
    )


def snapshot_export(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Export the published table to a fixed path, load new files, re-export, and return the exported table."""
    lake = Lake.over_tables(spark, tables_dir, out)
    export_dir = f"{lake.landing.root}/current"
    export = Export(
        lake, f"{export_dir}/spending", f"{export_dir}/processed_files.json", store_root
    )
    export.publish()
    load_new_files(lake)
    export.publish()
    return spark.read.parquet(export.table)

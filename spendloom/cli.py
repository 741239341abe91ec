"""Command-line interface. Machine-readable output is single-line JSON because ``spark-submit`` interleaves logs."""

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.catalog import QUERIES
from spendloom.functions.object_keys import PAGE_FOLDER, key_of_path
from spendloom.jobs.catchup import catch_up
from spendloom.jobs.corrections import repair_lost_loads, retract_files
from spendloom.jobs.daily import run_daily
from spendloom.jobs.export import Export, export_tables
from spendloom.jobs.extract import ExtractReport, backfill_gaps, land_outstanding
from spendloom.jobs.lake import Lake
from spendloom.jobs.load import LoadReport, load_new_files
from spendloom.jobs.manifest import rewrite_manifest
from spendloom.jobs.warehouse import build_warehouse, warehouse_table
from spendloom.plans.words import count_words
from spendloom.session import build_session
from spendloom.sources.archive import LISTING_SCHEMA, Archive
from spendloom.sources.manifests import read_saved_manifests, write_saved_manifest
from spendloom.sources.paged import Endpoint, HttpSource, PagedSource, TableSource
from spendloom.sources.reports import read_json_array
from spendloom.sources.storage import resolve_path
from spendloom.sources.tables import read_with_schema
from spendloom.sources.versioned import Version
from spendloom.streaming.follow import follow_source
from spendloom.streaming.ingest import report_empty_pages, start_ingest

Arguments = argparse.Namespace


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    archive = (
        Archive(read_with_schema(spark, args.archive, "landed_files"))
        if args.archive
        else None
    )
    inventory_df = (
        spark.read.schema(LISTING_SCHEMA).parquet(args.inventory)
        if args.inventory
        else None
    )
    return Lake.at(spark, args.lake, args.page_folder, archive, inventory_df)


def _create_export(lake: Lake, folder: str) -> Export:
    return Export(
        lake,
        f"{folder.rstrip('/')}/spending",
        f"{folder.rstrip('/')}/processed_files.json",
    )


def _paths_to_object_keys(lake: Lake, paths: Sequence[str]) -> DataFrame:
    """Convert paths to object keys. Accepts paths printed by a load, URIs in any bucket, and bare keys."""
    rows = [(path.removeprefix(f"{lake.landing.root}/"),) for path in paths]
    paths_df = lake.landing.spark.createDataFrame(rows, "path string")
    return paths_df.select(key_of_path(F.col("path")).alias("object_key"))


def _create_source(spark: SparkSession, args: Arguments) -> PagedSource:
    if args.source.startswith(("http://", "https://")):
        return HttpSource(spark, Endpoint(args.source), args.connections)
    return TableSource(read_with_schema(spark, args.source, "source_records"))


def _print_extract_report(report: ExtractReport) -> None:
    print(json.dumps({"new_offset": report.new_offset, "pages": report.pages.count()}))


def _print_stored_json(path: str) -> None:
    sys.stdout.writelines(read_json_array(path))
    print()


def _print_version(version: Version) -> None:
    print(json.dumps(vars(version)))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.result:
        df.write.parquet(args.result)
    else:
        df.show(truncate=40)


def _load_and_export(
    lake: Lake, args: Arguments, run_load: Callable[[], LoadReport]
) -> None:
    """Run a load and an optional export. The export is created first to fail fast on an invalid location."""
    export = _create_export(lake, args.export) if args.export else None
    report = run_load()
    if export:
        export.publish()
    _print_stored_json(report.processed_paths)


def _cmd_daily(spark: SparkSession, args: Arguments) -> None:
    """Extract and load pending pages, then print the newly processed paths."""
    lake = _open_lake(spark, args)
    _load_and_export(
        lake,
        args,
        lambda: run_daily(_create_source(spark, args), lake, args.run_date)[1],
    )


def _cmd_extract(spark: SparkSession, args: Arguments) -> None:
    """Extract pending pages to the landing zone and print the new offset."""
    _print_extract_report(
        land_outstanding(
            _create_source(spark, args), _open_lake(spark, args).landing, args.run_date
        )
    )


def _cmd_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill gaps in the landing zone caused by missing or corrupt pages."""
    _print_extract_report(
        backfill_gaps(
            _create_source(spark, args), _open_lake(spark, args).landing, args.run_date
        )
    )


def _cmd_follow(spark: SparkSession, args: Arguments) -> None:
    """Extract pending pages with a streaming query that tracks its own offset."""
    follow_source(
        _create_source(spark, args), _open_lake(spark, args).landing, args.run_date
    )


def _cmd_load(spark: SparkSession, args: Arguments) -> None:
    """Load unprocessed files and print their paths."""
    lake = _open_lake(spark, args)
    processed_df = (
        _paths_to_object_keys(lake, args.processed) if args.processed else None
    )
    _load_and_export(
        lake,
        args,
        lambda: load_new_files(lake, append=args.append, processed=processed_df),
    )


def _cmd_repair(spark: SparkSession, args: Arguments) -> None:
    """Reload processed files whose rows were never written to the snapshot and print their paths."""
    _print_stored_json(repair_lost_loads(_open_lake(spark, args)).paths)


def _cmd_retract(spark: SparkSession, args: Arguments) -> None:
    """Retract files from the snapshot and report the effect on each of their keys."""
    lake = _open_lake(spark, args)
    _write_or_show(retract_files(lake, _paths_to_object_keys(lake, args.paths)), args)


def _cmd_export(spark: SparkSession, args: Arguments) -> None:
    """Export the snapshot as plain Parquet and the manifest as JSON to fixed paths."""
    _create_export(_open_lake(spark, args), args.to).publish()


def _cmd_expire(spark: SparkSession, args: Arguments) -> None:
    """Expire all but the latest versions and print the unreferenced directories for manual deletion."""
    lake = _open_lake(spark, args)
    tables = (lake.snapshot, lake.manifest, lake.exports)
    print(json.dumps([part for table in tables for part in table.expire(args.keep)]))


def _cmd_catch_up(spark: SparkSession, args: Arguments) -> None:
    """Load a backlog in monthly batches and print each version."""
    for report in catch_up(_open_lake(spark, args)):
        _print_version(report.version)


def _cmd_ingest(spark: SparkSession, args: Arguments) -> None:
    """Merge landed files into the snapshot with a streaming query."""
    lake = _open_lake(spark, args)
    report_empty_pages(lake)
    start_ingest(lake, every=args.every).awaitTermination()


def _cmd_compact(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the snapshot after an import or append, and compact the manifest into a single part."""
    lake = _open_lake(spark, args)
    rewrite_manifest(lake.manifest)
    _print_version(lake.snapshot.compact())


def _cmd_take_over(spark: SparkSession, args: Arguments) -> None:
    """Bootstrap a lake from an existing Parquet table and its JSON manifests."""
    _open_lake(spark, args).take_over(
        args.published, read_saved_manifests(spark, args.manifest)
    )


def _cmd_export_manifest(spark: SparkSession, args: Arguments) -> None:
    """Print the manifest as a JSON object with the full path of each processed file."""
    lake = _open_lake(spark, args)
    path = lake.new_report_folder("manifest")
    write_saved_manifest(lake.manifest.read(), args.lake, path)
    _print_stored_json(path)


def _cmd_export_tables(spark: SparkSession, args: Arguments) -> None:
    """Export the landing zone and the snapshot to a table directory."""
    export_tables(_open_lake(spark, args), args.tables)


def _cmd_changes(spark: SparkSession, args: Arguments) -> None:
    """Report the rows inserted or updated since a given snapshot version."""
    snapshot = _open_lake(spark, args).snapshot
    _write_or_show(
        snapshot.changes(snapshot.version(args.since), snapshot.latest()), args
    )


def _cmd_status(spark: SparkSession, args: Arguments) -> None:
    """Print the latest snapshot version and its Parquet directories."""
    _print_version(_open_lake(spark, args).snapshot.latest())


def _cmd_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Build, validate and publish the star schema and data marts."""
    warehouse = warehouse_table(spark, f"{args.lake.rstrip('/')}/warehouse")
    build = build_warehouse(_open_lake(spark, args).snapshot.read(), warehouse)
    _print_version(
        Version(
            build.number,
            build.parts,
            {"models": resolve_path(warehouse.root, build.notes["models"])},
        )
    )


def _cmd_count_words(spark: SparkSession, args: Arguments) -> None:
    """Count the words in text files."""
    _write_or_show(count_words(spark.read.text(args.path).toDF("text")), args)


def _cmd_run(spark: SparkSession, args: Arguments) -> None:
    """Run a report, model or job on a directory of Parquet tables."""
    query = QUERIES[args.name]
    if args.out and "out" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} writes nothing but its result, and takes no --out"
        )
    _write_or_show(
        query(spark, args.tables, **({"out": args.out} if args.out else {})), args
    )


def _cmd_list() -> None:
    """Print the name and description of every registered report, model and job."""
    sys.stdout.write(
        "".join(f"{name}: {query.__doc__}\n" for name, query in QUERIES.items())
    )


def _parse_path_list(text: str) -> list[str]:
    paths = json.loads(text)
    if not isinstance(paths, list) or not all(isinstance(path, str) for path in paths):
        raise argparse.ArgumentTypeError("not a JSON array of paths")
    return paths


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder or bucket")
    lake.add_argument(
        "--page-folder",
        default=PAGE_FOLDER,
        help="where the pages lie under the root (%(default)s)",
    )
    lake.add_argument(
        "--archive",
        help="Parquet table of older objects that are no longer in the page folder",
    )
    lake.add_argument(
        "--inventory",
        help=f"Parquet report to use in place of listing the folder: {LISTING_SCHEMA}",
    )
    export = argparse.ArgumentParser(add_help=False)
    export.add_argument("--export", help="end with an export to this folder")
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source",
        required=True,
        help="URL of the paged API, or a Parquet table of wide records",
    )
    source.add_argument(
        "--connections",
        type=int,
        default=HttpSource.connections,
        help="requests at a time",
    )
    source.add_argument(
        "--run-date", type=dt.date.fromisoformat, default=dt.datetime.now(dt.UTC).date()
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="spendloom", description="Extract, load and analyse yearly drug spending."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("daily", _cmd_daily, lake, source, export)
    add_command("extract", _cmd_extract, lake, source)
    add_command("backfill", _cmd_backfill, lake, source)
    add_command("follow", _cmd_follow, lake, source)
    load = add_command("load", _cmd_load, lake, export)
    load.add_argument(
        "--append", action="store_true", help="add the rows without deduplicating"
    )
    load.add_argument(
        "--processed",
        type=_parse_path_list,
        default=[],
        help="JSON array of further paths to leave out",
    )
    add_command("catch-up", _cmd_catch_up, lake)
    add_command("ingest", _cmd_ingest, lake).add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add_command("compact", _cmd_compact, lake)
    add_command("repair", _cmd_repair, lake)
    add_command("retract", _cmd_retract, lake, result).add_argument(
        "paths", type=_parse_path_list, help="JSON array of paths"
    )
    add_command("export", _cmd_export, lake).add_argument(
        "--to", required=True, help="gets spending and processed_files.json"
    )
    add_command("expire", _cmd_expire, lake).add_argument(
        "--keep", type=int, required=True, help="versions to retain"
    )
    take_over = add_command("take-over", _cmd_take_over, lake)
    take_over.add_argument("--published", required=True, help="the Parquet table")
    take_over.add_argument(
        "--manifest", required=True, help="a JSON manifest, or a folder of its versions"
    )
    add_command("export-manifest", _cmd_export_manifest, lake)
    add_command("export-tables", _cmd_export_tables, lake).add_argument(
        "--tables", required=True, help="a new folder"
    )
    add_command("changes", _cmd_changes, lake, result).add_argument(
        "--since", type=int, required=True, help="version number"
    )
    add_command("status", _cmd_status, lake)
    add_command("warehouse", _cmd_warehouse, lake)
    add_command("count-words", _cmd_count_words, result).add_argument("path")
    add_command("list", _cmd_list)
    run = add_command("run", _cmd_run, result)
    run.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that the list command prints",
    )
    run.add_argument(
        "--tables", required=True, help="folder with the tables as NAME.parquet"
    )
    run.add_argument(
        "--out",
        help="folder for what the job stores; a second run carries on from the first",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    if args.action is _cmd_list:
        _cmd_list()
    else:
        args.action(
            SparkSession.getActiveSession()
            or build_session("spendloom", settings=dict(args.conf)),
            args,
        )

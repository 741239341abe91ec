"""End-to-end daily job: extract, then load."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs.extract import TABLES_RUN_DATE, ExtractReport, land_outstanding
from spendloom.jobs.lake import Lake
from spendloom.jobs.load import LoadReport, load_new_files
from spendloom.sources.paged import PagedSource, TableSource
from spendloom.sources.tables import read_table


def run_daily(
    source: PagedSource, lake: Lake, run_date: dt.date
) -> tuple[ExtractReport, LoadReport]:
    """Land pending pages, merge all unprocessed files into the snapshot, and mark them as processed.

    Each step derives its work from the lake's state rather than the previous step's result, so an interrupted run
    can safely be restarted. The landing area is listed only once.
    """
    lake = lake.listed_once()
    return land_outstanding(source, lake.landing, run_date), load_new_files(lake)


def daily_spending_run(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    run_date: dt.date = TABLES_RUN_DATE,
) -> DataFrame:
    """Land pending source pages, load all unprocessed files, and return the published snapshot."""
    lake = Lake.over_tables(spark, tables_dir, out)
    _, load_report = run_daily(
        TableSource(read_table(spark, tables_dir, "source_records")), lake, run_date
    )
    return lake.snapshot.read(load_report.version)

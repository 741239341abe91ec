"""Corrections outside the incremental load: reprocessing files and retracting previously loaded files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.jobs.lake import Lake
from spendloom.jobs.load import load_new_files, mark_published_files
from spendloom.jobs.staging import stage_pages
from spendloom.operators.joins import JoinSide
from spendloom.operators.reshape import to_typed_long_rows
from spendloom.plans.landing import unprocessed
from spendloom.plans.page_checks import validate_pages
from spendloom.schema import NAME_FIELDS, PRODUCT_YEAR, PUBLISHED_COLUMNS
from spendloom.sources.pages import filter_page_files, wide_records
from spendloom.sources.reports import write_quarantine, write_json_array
from spendloom.sources.snapshot import best_rows, is_deduplicated
from spendloom.sources.versioned import Version
from spendloom.workspace import checkpoint, checkpoint_and_measure

# Sort key for min(): highest spending first (NaN above all numbers, nulls last), with ties going to the lowest key.
_PRECEDENCE = (
    "(total_spending IS NULL, NOT isnan(total_spending), -total_spending, object_key)"
)


@dataclass(frozen=True)
class RepairReport:
    """Result of a repair.

    ``gaps`` maps each repaired key to its ``restored_from`` file. Pass ``paths`` to ``read_json_array`` to get the
    reloaded file paths.
    """

    version: Version
    gaps: JoinSide
    paths: str


def _get_active_files(lake: Lake) -> DataFrame:
    """Update the manifest and return the processed files that have not been retracted."""
    mark_published_files(lake)
    return unprocessed(lake.manifest.read(), lake.retracted.read()).select("object_key")


def _read_pages(lake: Lake, files: DataFrame) -> DataFrame:
    listing = filter_page_files(lake.landing.listing(), lake.landing.folder)
    return lake.landing.read(listing.join(files, "object_key", "left_semi"))


def repair_lost_loads(lake: Lake) -> RepairReport:
    """Merge rows from processed files whose key is missing from the snapshot or has lower spending there.

    Deleted or unreadable processed files are reported but remain in the manifest.
    """
    lake, report_folder, version = (
        lake.listed_once(),
        lake.new_report_folder("repair"),
        lake.snapshot.latest(),
    )
    active_files = _get_active_files(lake)
    write_quarantine(
        unprocessed(active_files, lake.landing.listing()),
        report_folder,
        "deleted_files",
    )
    rows, _ = stage_pages(_read_pages(lake, active_files), report_folder, "object_key")

    # Published rows have a null object_key, which sorts first, so they win ties.
    keys = rows.unionByName(
        lake.snapshot.read(version), allowMissingColumns=True
    ).groupBy(*PRODUCT_YEAR)
    keys = keys.agg(
        F.expr(f"min({_PRECEDENCE}).object_key AS restored_from"),
        F.expr(
            "max(struct(total_spending)) FILTER (WHERE object_key IS NULL) AS standing"
        ),
    )
    gaps = JoinSide.of(keys.filter("restored_from IS NOT NULL"))
    is_missing = "restored_from IS NOT NULL AND (standing IS NULL OR struct(total_spending) > standing)"
    missing, metrics = checkpoint_and_measure(
        gaps.lookup(rows, PRODUCT_YEAR).filter(is_missing), lost=F.count("*")
    )
    if metrics["lost"] or not is_deduplicated(version):
        version = lake.snapshot.merge(
            missing.select(*PUBLISHED_COLUMNS), metrics["lost"], version
        )
    write_json_array(
        lake.landing.paths(missing.select("object_key").distinct()),
        f"{report_folder}/reloaded_paths",
    )
    return RepairReport(version, gaps, f"{report_folder}/reloaded_paths")


def retract_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Republish the snapshot without ``files``, identified by ``object_key``, and exclude them from future loads.

    Affected keys are recomputed from the remaining processed files and the adopted table, if any. Rows from the
    adopted table cannot be retracted. Returns each affected key with its ``old_spending``, ``new_spending`` and
    ``outcome``. Rerun an interrupted retraction to complete it.
    """
    lake, before, files = (
        lake.listed_once(),
        lake.snapshot.latest(),
        checkpoint(files.select("object_key").distinct()),
    )
    retracted_version = lake.retracted.latest()
    lake.retracted.append(
        unprocessed(files, lake.retracted.read(retracted_version)), retracted_version
    )

    retracted_rows = to_typed_long_rows(
        wide_records(_read_pages(lake, files), fields=NAME_FIELDS), NAME_FIELDS
    )
    keys = JoinSide.of(
        retracted_rows.select(*PRODUCT_YEAR)
        .distinct()
        .withColumn("is_affected", F.lit(True))
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            keys.lookup(df, PRODUCT_YEAR)
            .filter("is_affected")
            .select(*PUBLISHED_COLUMNS)
        )

    remaining_rows = to_typed_long_rows(
        wide_records(_read_pages(lake, _get_active_files(lake)))
    )
    restated_rows = checkpoint(
        best_rows(filter_affected(remaining_rows.unionByName(lake.snapshot.adopted())))
    )
    lake.snapshot.restate(keys.rows, restated_rows, before)

    old = filter_affected(lake.snapshot.read(before)).selectExpr(
        *PRODUCT_YEAR, "total_spending AS old"
    )
    new = restated_rows.selectExpr(
        *PRODUCT_YEAR, "total_spending AS new", "true AS remains"
    )
    combined = keys.rows.unionByName(old, allowMissingColumns=True).unionByName(
        new, allowMissingColumns=True
    )
    return combined.groupBy(*PRODUCT_YEAR).agg(
        F.max("old").alias("old_spending"),
        F.max("new").alias("new_spending"),
        F.when(F.count("remains") == 0, "removed")
        .when(F.equal_null(F.max("old"), F.max("new")), "unchanged")
        .otherwise("lowered")
        .alias("outcome"),
    )


def lost_load_repair(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Reprocess files to restore rows missing from the loaded table, tagging each restored row with its source file."""
    lake = Lake.over_tables(spark, tables_dir, out, published="loaded_spending")
    report = repair_lost_loads(lake)
    return report.gaps.lookup(lake.snapshot.read(report.version), PRODUCT_YEAR).drop(
        "standing"
    )


def bad_page_retraction(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Load all pages, retract those that fail validation, and return the outcome for each affected key."""
    lake = Lake.over_landed_files(spark, tables_dir, out)
    load_new_files(lake)
    validation_results = checkpoint(validate_pages(lake.landing.pages()))
    return retract_files(
        lake, validation_results.filter("verdict NOT IN ('ok', 'unreadable')")
    )

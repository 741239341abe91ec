"""Reshape metrics between long and wide formats, as raw text, published types or exact decimals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.casts import to_decimal
from spendloom.functions.once import with_pushdown_barrier
from spendloom.operators.reshape import (
    for_each_year,
    long_to_wide,
    to_typed_long_rows,
    wide_to_long,
)
from spendloom.plans.figures import claim_histories
from spendloom.schema import BASE_FIELDS, METRICS, NAME_FIELDS, PRODUCT, PRODUCT_YEAR
from spendloom.sources.pages import parse_record_maps, read_page_files
from spendloom.sources.tables import read_table


def _discover_years(records: Column) -> Column:
    """Extract the years from a page's metric field names. Deduplicate field lists first, as nearly all are the same."""
    fields = F.flatten(F.array_distinct(F.transform(records, F.map_keys)))
    field_pattern = (
        rf"\A(?:{'|'.join(metric.source for metric in METRICS)})_([0-9]{{4}})\z"
    )
    years = F.transform(fields, lambda name: F.regexp_extract(name, field_pattern, 1))
    return F.array_remove(F.array_distinct(years), "")


def unpivot_by_discovered_years(pages: DataFrame) -> DataFrame:
    """Unpivot each record into one row of raw text per year found in its own metric field names."""
    parsed = pages.select(
        "object_key",
        with_pushdown_barrier(parse_record_maps(F.col("body"))).alias("records"),
    )
    rows = (
        parsed.withColumn(
            "years", with_pushdown_barrier(_discover_years(F.col("records")))
        )
        .select(
            "object_key",
            "years",
            F.posexplode("records").alias("record_index", "record"),
        )
        .withColumn("year", F.explode("years"))
    )
    key_exprs = {metric.cell: f"'{metric.source}_' || year" for metric in METRICS}
    return rows.filter(
        " OR ".join(f"map_contains_key(record, {key})" for key in key_exprs.values())
    ).selectExpr(
        "object_key",
        "record_index",
        "year",
        *(f"record['{field.source}'] AS {field.cell}" for field in NAME_FIELDS),
        *(f"record[{key}] AS {cell}" for cell, key in key_exprs.items()),
    )


def pivot_years(published: DataFrame) -> DataFrame:
    """Pivot to one row per product, with the spending and claims from each year's highest-spending row."""
    metrics = for_each_year(
        total_spending="spending_{year}", total_claims="claims_{year}"
    )
    return claim_histories(published).select(*PRODUCT, *metrics)


def decimal_metrics(records: DataFrame) -> DataFrame:
    """Cast spending and units to decimals, keeping the highest-spending row per product-year. Ties go to most units."""
    renamed = records.withColumnsRenamed(
        {field.cell: field.published for field in NAME_FIELDS}
    )
    metrics = F.struct(
        to_decimal(F.col("tot_spndng"), 20, 2).alias("total_spending"),
        to_decimal(F.col("tot_dsg_unts"), 20, 3).alias("total_dosage_units"),
    )
    decimal_rows = wide_to_long(
        renamed, PRODUCT, ["tot_spndng", "tot_dsg_unts"]
    ).withColumn("figures", metrics)
    deduped = long_to_wide(decimal_rows, PRODUCT, figures="max(figures)")
    return wide_to_long(deduped, PRODUCT, ["figures"]).select(
        *PRODUCT_YEAR, "figures.*"
    )


def unpivot_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot wide records into one row per year, preserving every cell's raw text."""
    id_cols = ["row_offset", *(field.cell for field in BASE_FIELDS)]
    return wide_to_long(
        read_table(spark, tables_dir, "source_records"),
        id_cols,
        [metric.cell for metric in METRICS],
    )


def typed_long_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot wide text records into typed yearly rows with the published column names; invalid values become null."""
    return to_typed_long_rows(read_table(spark, tables_dir, "source_records"))


def unpivot_discovered_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot landed pages by the years in their field names, so a new or dropped year needs no code change."""
    return unpivot_by_discovered_years(read_page_files(spark, tables_dir))


def pivot_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot the published table to one row per product, with spending and claims columns for each year."""
    return pivot_years(read_table(spark, tables_dir, "published_spending"))


def exact_decimal_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return spending and units as decimals, avoiding the precision loss and overflow of the published 32-bit types."""
    return decimal_metrics(read_table(spark, tables_dir, "source_records"))

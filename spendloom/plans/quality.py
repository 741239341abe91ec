"""Data quality reports: cast losses, duplicate keys, reconciliation of reported metrics, and column profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.casts import cast_to_type, has_fraction, is_blank, to_float
from spendloom.functions.numbers import (
    MAGNITUDE_BANDS,
    finite_or_null,
    magnitude_band,
    positive_or_null,
    total,
)
from spendloom.operators.reshape import (
    for_each_year,
    to_typed_long_rows,
    wide_to_long,
    yearly_column_names,
)
from spendloom.plans.figures import spending_histories
from spendloom.schema import (
    DRUG,
    FIELDS,
    GROWTH_FIELDS,
    METRICS,
    NUMERIC_FIELDS,
    OVERALL,
    PRODUCT_YEAR,
    YEARS,
)
from spendloom.sources.reports import run_folder, write_quarantine
from spendloom.sources.tables import read_table
from spendloom.workspace import checkpoint

_CONVERTED_CELLS = {field.cell: field.type for field in GROWTH_FIELDS} | {
    f"{metric.cell}_{year}": metric.type for year in YEARS for metric in METRICS
}
_CAST_OUTCOMES = ("null", "blank", "lost", "truncated", "kept")

# The denominator column for each reported spending average, and the base year for each growth rate.
_AVERAGE_DENOMINATORS = {
    "avg_spend_per_claim": "total_claims",
    "avg_spend_per_beneficiary": "total_beneficiaries",
}
_GROWTH_BASE_YEARS = {
    field.cell: year for field, year in zip(GROWTH_FIELDS, (YEARS[0], YEARS[-2]))
}
# Allowed difference between reported and computed values: an absolute tolerance (MARGIN) plus a relative one (SHARE).
TOTAL_MARGIN, TOTAL_SHARE = 1.0, 0.001
DERIVED_MARGIN, DERIVED_SHARE = 0.005, 0.01


def classify_cast_outcomes(records: DataFrame) -> DataFrame:
    """Return one row per cast cell: ``row_offset``, ``column_name``, ``raw_text`` and the cast outcome (``fate``)."""
    stack_args = ", ".join(
        f"'{cell}', '{type_}', {cell}" for cell, type_ in _CONVERTED_CELLS.items()
    )
    cells = records.selectExpr(
        "row_offset",
        f"stack({len(_CONVERTED_CELLS)}, {stack_args}) AS (column_name, type, text)",
    )
    text, type_ = F.col("text"), F.col("type")
    cast_failed = F.coalesce(
        *(
            F.when(type_ == name, cast_to_type(text, name).isNull())
            for name in ("float", "int", "boolean")
        )
    )
    outcome = (
        F.when(text.isNull(), "null")
        .when(cast_failed, F.when(is_blank(text), "blank").otherwise("lost"))
        .when((type_ == "int") & has_fraction(text), "truncated")
        .otherwise("kept")
    )
    return cells.select(
        "row_offset", "column_name", text.alias("raw_text"), outcome.alias("fate")
    )


def summarize_cast_outcomes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return cast outcome counts per column and the non-blank cells that failed to cast, scanning the records once."""
    lost_cell = F.expr(
        "if(fate = 'lost', struct(row_offset, raw_text), NULL) AS lost_cell"
    )
    outcomes = checkpoint(
        classify_cast_outcomes(records)
        .groupBy("column_name", "fate", lost_cell)
        .count()
    )
    columns = records.sparkSession.range(1).select(
        F.explode(F.lit(list(_CONVERTED_CELLS))).alias("column_name")
    )
    counts = outcomes.unionByName(columns, allowMissingColumns=True).groupBy(
        "column_name"
    )
    counts = counts.agg(
        *(
            F.expr(f"sum(if(fate = '{outcome}', count, 0)) AS {outcome}_cells")
            for outcome in _CAST_OUTCOMES
        )
    )
    return counts, outcomes.filter("fate = 'lost'").select(
        "lost_cell.row_offset", "column_name", "lost_cell.raw_text"
    )


def find_duplicate_keys(published: DataFrame) -> DataFrame:
    """Find duplicate product-year keys and their excess spending: the sum over all but the highest-spending row."""
    spending = finite_or_null(F.col("total_spending"))
    distinct_rows = published.groupBy(*published.columns).agg(
        F.count("*").alias("copies")
    )
    banded = distinct_rows.withColumns(
        {"spending": spending, "band": magnitude_band(spending)}
    )
    key_stats = banded.groupBy(*PRODUCT_YEAR).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min("spending").cast("float").alias("lowest_spending"),
        F.max("spending").cast("float").alias("highest_spending"),
        F.max_by("band", "spending").alias("highest_band"),
        *(
            F.expr(f"sum(if(band = {band}, spending * copies, 0)) AS `band {band}`")
            for band in MAGNITUDE_BANDS
        ),
    )
    excess = total(
        F.expr(f"`band {band}` - highest_spending * int(highest_band = {band})")
        for band in MAGNITUDE_BANDS
    )
    metrics = [
        "row_count",
        "distinct_rows",
        "lowest_spending",
        "highest_spending",
        excess.alias("excess_spending"),
    ]
    return key_stats.filter("row_count > 1").select(*PRODUCT_YEAR, *metrics)


def reconcile_totals(histories: DataFrame) -> DataFrame:
    """Compare each drug's reported yearly spending with the sum over its manufacturers and assign a ``verdict``."""
    aggregations = {
        "overall_spending": "sum(spending_{year}) FILTER (WHERE is_total)",
        "detail_spending": "sum(spending_{year}) FILTER (WHERE NOT is_total)",
        "detail_rows": "count(spending_{year}) FILTER (WHERE NOT is_total)",
    }
    flagged = histories.withColumn(
        "is_total", F.col("manufacturer_name").eqNullSafe(OVERALL)
    )
    totals = wide_to_long(
        flagged.groupBy(*DRUG).agg(*for_each_year(**aggregations)),
        DRUG,
        list(aggregations),
    )
    overall = F.col("overall_spending")
    detail = F.col("detail_spending")
    verdict = (
        F.when(overall.isNull(), "no_overall")
        .when(detail.isNull(), "no_detail")
        .when(
            F.abs(overall - detail) <= TOTAL_MARGIN + TOTAL_SHARE * F.abs(overall),
            "match",
        )
        .otherwise("mismatch")
    )
    with_spending = totals.filter(overall.isNotNull() | detail.isNotNull())
    return with_spending.select(*DRUG, "year", *aggregations, verdict.alias("verdict"))


def _comparison_struct(column_name: Column, stated: Column, computed: Column) -> Column:
    stated = finite_or_null(stated)
    return F.struct(
        column_name.alias("column_name"),
        stated.alias("stated_value"),
        computed.alias("computed_value"),
    )


def _average_checks(records: DataFrame) -> DataFrame:
    rows = to_typed_long_rows(
        records,
        [
            FIELDS[name]
            for name in (
                "total_spending",
                *_AVERAGE_DENOMINATORS,
                *_AVERAGE_DENOMINATORS.values(),
            )
        ],
    )
    spending = finite_or_null(F.col("total_spending"))
    checks = [
        _comparison_struct(
            F.concat(F.lit(f"{FIELDS[average].cell}_"), "year"),
            F.col(average),
            spending / positive_or_null(F.col(denominator)),
        )
        for average, denominator in _AVERAGE_DENOMINATORS.items()
    ]
    return rows.select("row_offset", F.inline(F.array(*checks)))


def _growth_checks(records: DataFrame) -> DataFrame:
    price_cols = dict(
        zip(YEARS, yearly_column_names(FIELDS["avg_spend_per_dosage_unit"].cell))
    )
    typed = records.withColumns(
        {
            cell: to_float(F.col(cell))
            for cell in (*price_cols.values(), *_GROWTH_BASE_YEARS)
        }
    )

    def compute_cagr(base_year: str) -> Column:
        factor = positive_or_null(F.col(price_cols[YEARS[-1]])) / positive_or_null(
            F.col(price_cols[base_year])
        )
        return factor ** (1 / (int(YEARS[-1]) - int(base_year))) - 1

    checks = [
        _comparison_struct(F.lit(cell), F.col(cell), compute_cagr(base_year))
        for cell, base_year in _GROWTH_BASE_YEARS.items()
    ]
    return typed.select("row_offset", F.inline(F.array(*checks)))


def find_derived_metric_mismatches(records: DataFrame) -> DataFrame:
    """Find reported averages and growth rates that differ from their recomputed values by more than the tolerance."""
    stated = F.col("stated_value")
    computed = F.col("computed_value")
    checks = _average_checks(records).union(_growth_checks(records))
    return checks.filter(
        F.abs(stated - computed) > DERIVED_MARGIN + DERIVED_SHARE * F.abs(computed)
    )


def column_profile(published: DataFrame) -> DataFrame:
    """Compute yearly counts, min, max and mean per numeric column. Group by value first for exact distinct counts."""
    columns = [field.published for field in NUMERIC_FIELDS]
    numeric = published.selectExpr(
        "year", *(f"double({name}) AS {name}" for name in columns)
    )
    values = numeric.unpivot("year", columns, "column_name", "value")
    value_counts = (
        values.groupBy("year", "column_name", "value")
        .count()
        .withColumn("number", finite_or_null(F.col("value")))
    )
    return value_counts.groupBy("year", "column_name").agg(
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr(
            "sum(if(value IS NOT NULL AND number IS NULL, count, 0)) AS nonfinite_count"
        ),
        F.expr("sum(if(number IS NOT NULL, count, 0)) AS finite_count"),
        F.count("number").alias("distinct_count"),
        F.expr("sum(if(number < 0, count, 0)) AS negative_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.expr(
            "sum(number * count) / sum(if(number IS NOT NULL, count, NULL)) AS mean_value"
        ),
    )


def cast_loss_report(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Count the cells nulled or truncated by lenient casts, and quarantine non-blank cells that fail to cast."""
    counts, lost_cells = summarize_cast_outcomes(
        read_table(spark, tables_dir, "source_records")
    )
    write_quarantine(lost_cells, run_folder(spark, out, "conversion"), "lost_cells")
    return counts


def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate keys left by appends to the published table, and how much they inflate total spending."""
    return find_duplicate_keys(read_table(spark, tables_dir, "published_spending"))


def overall_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each drug's reported yearly total with the sum over its manufacturers."""
    return reconcile_totals(
        spending_histories(read_table(spark, tables_dir, "published_spending"))
    )


def derived_figures_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find source records whose reported averages or growth rates are inconsistent with the underlying metrics."""
    return find_derived_metric_mismatches(
        read_table(spark, tables_dir, "source_records")
    )


def published_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the published table's numeric columns by year, as a check before downstream models read it."""
    return column_profile(read_table(spark, tables_dir, "published_spending"))

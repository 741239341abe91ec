"""One-year-ahead spending forecast based on each record's trends in spending, price and claims."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import clamp, is_positive, positive_or_null
from spendloom.models.linear import fit_median_regression
from spendloom.models.series import (
    changes,
    checkpoint_features,
    figure,
    get_log_series,
    series_median,
    with_log_metrics,
)
from spendloom.operators.reshape import wide_to_long, yearly_column_names
from spendloom.schema import YEARS
from spendloom.sources.tables import read_table

_TREND_METRICS = {
    "spending": "total_spending",
    "price": "avg_spend_per_dosage_unit",
    "claims": "total_claims",
}
# A trend requires two prior years, so training starts from the third year.
_TRAINING_YEARS = YEARS[2:-1]
_TARGET_YEAR = YEARS[-1]
# Absolute log changes above this threshold are treated as one-offs or errors and excluded from trends.
_MAX_TREND = 0.7


def _trend_before(metric: str, year: str) -> Column:
    """Return the metric's median year-over-year log change before ``year``, excluding outliers."""
    log_changes = changes(get_log_series(metric, YEARS[: YEARS.index(year)]))
    return series_median(
        [F.when(F.abs(change) <= _MAX_TREND, change) for change in log_changes]
    )


def _build_histories(records: DataFrame) -> DataFrame:
    """Return each record's last two spending values, its trends before each year, and its growth per training year."""
    years = (*_TRAINING_YEARS, _TARGET_YEAR)
    columns = {
        f"{name}_{year}": _trend_before(metric, year)
        for name, metric in _TREND_METRICS.items()
        for year in years
    }
    columns |= dict(
        zip(
            yearly_column_names("growth", _TRAINING_YEARS),
            changes(get_log_series("total_spending", YEARS[1:-1])),
            strict=True,
        )
    )
    columns["last_spending"] = figure("total_spending", YEARS[-2])
    columns["actual_spending"] = positive_or_null(
        figure("total_spending", _TARGET_YEAR)
    )
    return (
        with_log_metrics(records, list(_TREND_METRICS.values()), YEARS[:-1])
        .withColumns(columns)
        .select("row_offset", *columns)
    )


def _build_examples(
    histories: DataFrame,
    years: Sequence[str],
    passthrough_cols: Sequence[str],
    *labels: str,
) -> DataFrame:
    """Unpivot to one row per record and year, imputing missing trends by assuming spending is price times claims."""
    return wide_to_long(
        histories, passthrough_cols, [*_TREND_METRICS, *labels], years
    ).withColumns(
        {
            "spending": F.expr("coalesce(spending, price + claims, claims, price, 0)"),
            "price": F.expr("coalesce(price, spending - claims, 0)"),
            "claims": F.expr("coalesce(claims, spending - price, spending, 0)"),
        }
    )


def forecast_latest_year(records: DataFrame) -> DataFrame:
    """Predict the latest year's spending for each record with positive spending in the previous year.

    The model regresses each training year's growth on the trends preceding it. Actual latest-year spending is
    returned for comparison only.
    """
    histories = checkpoint_features(_build_histories(records))
    train_df = _build_examples(histories, _TRAINING_YEARS, [], "growth").filter(
        "growth IS NOT NULL"
    )
    log_growth = clamp(
        fit_median_regression(train_df, list(_TREND_METRICS), "growth"),
        -2 * _MAX_TREND,
        2 * _MAX_TREND,
    )

    output_cols = ["row_offset", "last_spending", "actual_spending"]
    last_spending = F.col("last_spending")
    scoring_df = _build_examples(
        histories.filter(is_positive(last_spending)), [_TARGET_YEAR], output_cols
    )
    return scoring_df.select(
        *output_cols, (last_spending * F.exp(log_growth)).alias("forecast_spending")
    )


def spending_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each record's latest-year spending from prior years and return it alongside the actual value."""
    return forecast_latest_year(read_table(spark, tables_dir, "source_records"))

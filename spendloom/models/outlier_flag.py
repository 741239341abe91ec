"""Logistic regression model for the source's outlier flag, which marks unit prices distorted by extreme claims."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import clamp, positive_or_null
from spendloom.models.linear import fit_logistic_regression
from spendloom.models.series import get_log_series, series_median, with_log_metrics
from spendloom.operators.reshape import to_typed_long_rows
from spendloom.schema import CELLS, FIELDS, YEARS
from spendloom.sources.tables import read_table

_PRICE_METRIC = "avg_spend_per_dosage_unit"
_INPUT_METRICS = (_PRICE_METRIC, "total_spending", "total_dosage_units", "total_claims")
_SIGNALS = ("weighting_gap", "price_shift", "volume")
_FEATURES = (*_SIGNALS, *(f"{name}_unknown" for name in _SIGNALS))
_FEATURE_GRID = 0.25
# Bounds on relative differences before log scaling: smaller gaps are rounding noise, larger ones are typos.
_SMALLEST_GAP, _LARGEST_GAP = 0.01, 0.5


def _log_abs_difference(left: Column, right: Column) -> Column:
    return F.log(
        clamp(F.abs(left - right), _SMALLEST_GAP, _LARGEST_GAP) / _SMALLEST_GAP
    )


def _build_examples(records: DataFrame, years: tuple[str, ...]) -> DataFrame:
    """Return one row per record and year with the ``outlier_flag`` label and the ``_FEATURES`` columns.

    No feature is derived from a flag. Extreme claims skew the weighted price away from both spending per unit and the
    record's median price, and have more effect when claim volume is low.
    """
    wide_df = with_log_metrics(records, [_PRICE_METRIC]).select(
        "row_offset",
        series_median(get_log_series(_PRICE_METRIC)).alias("usual_price"),
        *CELLS,
    )
    long_df = to_typed_long_rows(
        wide_df, [FIELDS[name] for name in (*_INPUT_METRICS, "outlier_flag")], years
    )
    log_df = long_df.withColumns(
        {name: F.log(positive_or_null(F.col(name))) for name in _INPUT_METRICS}
    )

    price, spending, units, claims = map(F.col, _INPUT_METRICS)
    signals = dict(
        zip(
            _SIGNALS,
            (
                _log_abs_difference(price, spending - units),
                _log_abs_difference(price, F.col("usual_price")),
                claims,
            ),
        )
    )
    null_indicators = {
        f"{name}_unknown": F.isnull(name).cast("double") for name in _SIGNALS
    }
    return (
        log_df.withColumns(signals)
        .withColumns(null_indicators)
        .fillna(0.0, list(_SIGNALS))
    )


def score_latest_flags(records: DataFrame) -> DataFrame:
    """Train on earlier years and return each record's outlier probability and actual flag for the latest year."""
    train_df = _build_examples(records, YEARS[:-1]).filter("outlier_flag IS NOT NULL")
    score = fit_logistic_regression(train_df, _FEATURES, "outlier_flag", _FEATURE_GRID)
    latest_df = _build_examples(records, YEARS[-1:])
    return latest_df.select(
        "row_offset", F.col("outlier_flag").alias("actual_flag"), score.alias("score")
    )


def outlier_flag_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the outlier flag model on the source's earlier years and score the latest year."""
    return score_latest_flags(read_table(spark, tables_dir, "source_records"))

"""Anomaly scores for source records, so likely reporting errors can be reviewed before a merge selects them.

Each signal measures one kind of inconsistency within a record. Its surprisal is the negative log of the fraction of
records that are at least as extreme, and the score is the sum of the surprisals. This needs neither labels nor
per-signal scaling; see Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution
Functions" (2022).
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.casts import is_blank
from spendloom.functions.numbers import count_non_null, total
from spendloom.models.series import (
    Series,
    changes,
    checkpoint_features,
    figure,
    max_abs_value,
    get_log_series,
    series_median,
    subtract_series,
    with_log_metrics,
)
from spendloom.operators.groups import with_group_aggregates
from spendloom.operators.reshape import yearly_column_names
from spendloom.schema import METRICS, NAME_FIELDS, PRODUCT, YEARS
from spendloom.sources.tables import read_table

_NUMERIC_METRICS = tuple(metric for metric in METRICS if metric.type != "boolean")
# Log-spaced histogram bins: each upper bound is 20% above the previous one. Bin 0 covers rounding noise.
_NOISE, _BIN_FACTOR, _BINS = 0.01, 1.2, 48


def _max_deviation(values: Series) -> Column:
    median = series_median(values)
    return F.greatest(F.greatest(*values) - median, median - F.least(*values))


def _anomaly_signals() -> dict[str, Column]:
    """Return the signal expressions by name. Per-year signals use the record's most extreme year."""
    spending, units, claims, beneficiaries, price, per_claim, per_beneficiary = (
        get_log_series(metric.published) for metric in _NUMERIC_METRICS
    )
    invalid_flags = [
        F.when(log_value.isNull() & ~is_blank(F.col(column_name)), True)
        for metric in _NUMERIC_METRICS
        for log_value, column_name in zip(
            get_log_series(metric.published), yearly_column_names(metric.cell)
        )
    ]
    return {
        "unit_price_mismatch": max_abs_value(
            subtract_series(price, subtract_series(spending, units))
        ),
        "claim_average_mismatch": max_abs_value(
            subtract_series(per_claim, subtract_series(spending, claims))
        ),
        "beneficiary_average_mismatch": max_abs_value(
            subtract_series(per_beneficiary, subtract_series(spending, beneficiaries))
        ),
        "spending_jump": _max_deviation(changes(spending)),
        "claim_cost_jump": _max_deviation(subtract_series(spending, claims)),
        "claim_size_jump": _max_deviation(subtract_series(units, claims)),
        "more_beneficiaries_than_claims": F.greatest(
            *subtract_series(beneficiaries, claims)
        ),
        "unusable_cells": count_non_null(invalid_flags),
    }


def _bin_index(signal: Column) -> Column:
    return F.least(
        F.greatest(F.ceil(F.log(_BIN_FACTOR, signal / _NOISE)), F.lit(0)),
        F.lit(_BINS - 1),
    ).cast("int")


def _binned_signals(records: DataFrame, signals: dict[str, Column]) -> DataFrame:
    """Return each record's name columns and yearly spending, with its signals' bin indices in ``bins``."""
    return with_log_metrics(
        records, [metric.published for metric in _NUMERIC_METRICS]
    ).select(
        "row_offset",
        *(F.col(field.cell).alias(field.published) for field in NAME_FIELDS),
        *(figure("total_spending", year).alias(f"spending_{year}") for year in YEARS),
        F.array(*map(_bin_index, signals.values())).alias("bins"),
    )


def _surprisal_table(binned_df: DataFrame, signal_count: int) -> np.ndarray:
    """Compute the surprisal for each signal and bin from a fixed-size histogram."""
    counts = np.zeros((signal_count, _BINS))
    for signal_index, bin_index, count in (
        binned_df.select(F.posexplode("bins")).groupBy("pos", "col").count().collect()
    ):
        counts[signal_index, bin_index] = count
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    return np.log(tail_counts[:, :1] / tail_counts)


def _with_wins_merge(binned_df: DataFrame) -> DataFrame:
    """Flag records that have their product's highest spending in a year where another record reports less."""
    spending_bounds = {
        f"{agg}_{year}": F.expr(f"{agg}(spending_{year})")
        for agg in ("min", "max")
        for year in YEARS
    }
    wins_merge_sql = " OR ".join(
        f"(spending_{year} = max_{year} AND max_{year} > min_{year})" for year in YEARS
    )
    return with_group_aggregates(binned_df, PRODUCT, **spending_bounds).withColumn(
        "wins_merge", F.expr(f"({wins_merge_sql}) IS TRUE")
    )


def score_records(records: DataFrame) -> DataFrame:
    """Return each record's non-negative anomaly ``score``, top signal (``main_reason``) and ``wins_merge`` flag."""
    signals = _anomaly_signals()
    binned_df = checkpoint_features(_binned_signals(records, signals))
    surprisals = {
        name: F.from_json(F.lit(json.dumps(bin_surprisals)), "array<double>")[
            F.col("bins")[signal_index]
        ]
        for signal_index, (name, bin_surprisals) in enumerate(
            zip(signals, _surprisal_table(binned_df, len(signals)).tolist())
        )
    }
    max_surprisal = F.greatest(*surprisals)
    reason = F.coalesce(
        *(F.when(F.col(name) == max_surprisal, name) for name in surprisals)
    )
    scored_df = _with_wins_merge(binned_df).withColumns(surprisals)
    return scored_df.select(
        "row_offset",
        *PRODUCT,
        total(map(F.col, surprisals)).alias("score"),
        F.when(max_surprisal > 0, reason).alias("main_reason"),
        "wins_merge",
    )


def suspicious_record_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute an anomaly score for each source record and report the signal that contributes most."""
    return score_records(read_table(spark, tables_dir, "source_records"))

"""Reshape between wide format (a ``{metric}_{year}`` column per metric and year) and long format (a row per year)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.casts import cast_to_type
from spendloom.operators.groups import KEY_HASH, group_by_with_hash_prefix
from spendloom.schema import ALL_FIELDS, BASE_FIELDS, CELLS, METRICS, YEARS, Field


def yearly_column_names(metric: str, years: Sequence[str] = YEARS) -> list[str]:
    """Return the wide-format column names for a metric."""
    return [f"{metric}_{year}" for year in years]


def for_each_year(years: Sequence[str] = YEARS, **templates: str) -> list[Column]:
    """Expand each named SQL template into one column per year, substituting the ``{year}`` placeholder.

    ``for_each_year(total="sum(spending_{year})")`` gives ``sum(spending_2018) AS total_2018`` and so on.
    """
    return [
        F.expr(f"{sql.format(year=year)} AS {name}_{year}")
        for year in years
        for name, sql in templates.items()
    ]


def with_previous_year(
    wide_df: DataFrame, metrics: Sequence[str], years: Sequence[str] = YEARS
) -> DataFrame:
    """Add ``previous_{metric}_{year}`` for each metric and year; it is null for the first year."""
    dtypes, lag_cols = dict(wide_df.dtypes), {}
    for names in (yearly_column_names(metric, years) for metric in metrics):
        lagged_values = [F.lit(None).cast(dtypes[names[0]]), *map(F.col, names)]
        lag_cols |= {
            f"previous_{name}": value for name, value in zip(names, lagged_values)
        }
    return wide_df.withColumns(lag_cols)


def wide_to_long(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    years: Sequence[str] = YEARS,
) -> DataFrame:
    """Unpivot ``{metric}_{year}`` columns to one row per input row and year, with ``id_cols``, metrics and ``year``.

    The input is scanned once and not shuffled. Rows whose metrics are all null are retained.
    """
    stack_args = ", ".join(
        "".join(f"`{metric}_{year}`, " for metric in metrics) + f"'{year}'"
        for year in years
    )
    return wide_df.select(
        *id_cols, F.expr(f"stack({len(years)}, {stack_args})").alias(*metrics, "year")
    )


def long_to_wide(
    long_df: DataFrame,
    keys: Sequence[str],
    years: Sequence[str] = YEARS,
    **aggregates: str,
) -> DataFrame:
    """Pivot to one row per key, with a ``{name}_{year}`` column for each named SQL aggregate and year.

    Unlike ``pivot``, this needs a single shuffle, with all years of a key in one row. An unexpected year raises an
    error, so that a new data release is not silently dropped.
    """
    unexpected_year_error = F.raise_error(
        F.concat(F.lit(f"expected the years {', '.join(years)} and found "), "year")
    )
    long_df = long_df.filter(
        F.when(F.col("year").isin(*years), True).otherwise(unexpected_year_error)
    )
    yearly_aggregates = {
        name: aggregate + " FILTER (WHERE year = '{year}')"
        for name, aggregate in aggregates.items()
    }
    return (
        group_by_with_hash_prefix(long_df, keys)
        .agg(*for_each_year(years, **yearly_aggregates))
        .drop(KEY_HASH)
    )


def to_typed_long_rows(
    records: DataFrame,
    fields: Sequence[Field] = ALL_FIELDS,
    years: Sequence[str] = YEARS,
) -> DataFrame:
    """Unpivot wide string records and cast them to the published schema, with any passthrough columns first.

    Spark does not apply column pruning to the unpivot's inputs, so callers should pass only the ``fields`` they need.
    """
    passthrough_cols = [name for name in records.columns if name not in CELLS]
    base_cols = {
        field.published: cast_to_type(F.col(field.cell), field.type)
        for field in fields
        if field in BASE_FIELDS
    }
    metrics = [field for field in fields if field in METRICS]
    long_df = wide_to_long(
        records.withColumns(base_cols),
        [*passthrough_cols, *base_cols],
        [metric.cell for metric in metrics],
        years,
    )
    typed_metrics = [
        cast_to_type(F.col(metric.cell), metric.type).alias(metric.published)
        for metric in metrics
    ]
    return long_df.select(*passthrough_cols, *base_cols, *typed_metrics, "year")

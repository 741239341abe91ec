"""Helpers for yearly time series held as lists of columns, oldest first, with null for missing or invalid values.

Plain columns are used because they support whole-stage codegen, unlike Spark's higher-order array functions.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.casts import cast_to_type
from spendloom.functions.numbers import count_non_null, positive_or_null
from spendloom.operators.reshape import yearly_column_names
from spendloom.schema import FIELDS, YEARS
from spendloom.session import default_settings
from spendloom.workspace import checkpoint

Series = Sequence[Column]


def figure(metric: str, year: str) -> Column:
    """Return the wide-format column for a published metric name and year, cast to its published type."""
    field = FIELDS[metric]
    return cast_to_type(F.col(f"{field.cell}_{year}"), field.type)


def with_log_metrics(
    records: DataFrame, metrics: Sequence[str], years: Sequence[str] = YEARS
) -> DataFrame:
    """Add log columns for the metrics' finite positive values, for use with ``get_log_series``."""
    return records.withColumns(
        {
            f"log_{metric}_{year}": F.log(positive_or_null(figure(metric, year)))
            for metric in metrics
            for year in years
        }
    )


def checkpoint_features(features: DataFrame) -> DataFrame:
    """Checkpoint features built from many columns, limiting codegen method size to what the JIT will compile."""
    with default_settings(
        features.sparkSession, {"spark.sql.codegen.hugeMethodLimit": "8000"}
    ):
        return checkpoint(features)


def get_log_series(metric: str, years: Sequence[str] = YEARS) -> Series:
    """Return the columns that ``with_log_metrics`` added for a metric."""
    return [F.col(name) for name in yearly_column_names(f"log_{metric}", years)]


def subtract_series(left: Series, right: Series) -> Series:
    """Return the element-wise difference of two series."""
    return [
        left_col - right_col for left_col, right_col in zip(left, right, strict=True)
    ]


def changes(values: Series) -> Series:
    """Return the year-over-year differences, starting from the second year."""
    return [value - previous for previous, value in pairwise(values)]


def series_median(values: Series) -> Column:
    """Return the median of the non-null values in a series, or null if there are none."""
    sorted_values = F.sort_array(F.array(*values), asc=False)
    non_null_count = count_non_null(values)
    return (
        F.get(sorted_values, F.shiftright(non_null_count - 1, 1))
        + F.get(sorted_values, F.shiftright(non_null_count, 1))
    ) / 2


def max_abs_value(values: Series) -> Column:
    """Return the largest absolute value in a series, or null if all values are null."""
    return F.greatest(*map(F.abs, values))

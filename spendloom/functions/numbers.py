"""Numeric helpers that handle nulls, NaNs and infinities in the metrics."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")
_BITS_PER_BAND = 20
_LOWEST_BAND, _HIGHEST_BAND = -2, 6
MAGNITUDE_BANDS = range(_LOWEST_BAND, _HIGHEST_BAND + 1)


def is_finite(value: Column) -> Column:
    """Check whether the value is finite, preserving nulls. NaN fails because Spark orders it above infinity."""
    return (value > -_INFINITY) & (value < _INFINITY)


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and positive, preserving nulls."""
    return (value > 0) & (value < _INFINITY)


def finite_or_null(value: Column) -> Column:
    """Return the value as a double if it is finite, otherwise null."""
    return F.when(is_finite(value), value.cast("double"))


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), value)


def clamp(
    value: Column, lower_bound: float | Column, upper_bound: float | Column
) -> Column:
    """Clamp the value to the given bounds, preserving nulls."""
    return F.when(
        value.isNotNull(),
        F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound)),
    )


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def sum_non_null(columns: Sequence[Column | str]) -> Column:
    """Return the row-wise sum, ignoring nulls like the ``sum`` aggregate. The result is null only if all inputs are."""
    return F.when(F.coalesce(*columns).isNotNull(), total(map(F.zeroifnull, columns)))


def count_non_null(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise count of non-null values in the columns."""
    return total(F.isnotnull(value).cast("int") for value in columns)


def pack_sort_key(value: Column, tie_breaker: Column) -> Column:
    """Pack a positive 32-bit float and a positive int into a bigint that preserves the pair's sort order.

    Spark needs a sort aggregate for the max of a struct, but can use a hash aggregate for a bigint. Adjacent
    floats differ by at least one part in 2^24, so their scaled logarithms never map to the same integer.
    """
    return F.floor(F.log2(value) * 2**24) * 2**31 + tie_breaker


def magnitude_band(value: Column) -> Column:
    """Bucket a finite float into one of ``MAGNITUDE_BANDS``, each spanning a factor of about a million.

    Adding a very large value to a double sum loses precision that subtracting it later cannot restore. Sums that
    must support retractions are therefore accumulated separately for each band.
    """
    band = F.floor(F.log2(F.abs(value)) / _BITS_PER_BAND).cast("int")
    return F.greatest(band, F.lit(_LOWEST_BAND))

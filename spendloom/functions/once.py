"""Keeping costly expressions from being evaluated again for each place that uses them."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_unless(value: Column, holds: Callable[[Column], Column]) -> Column:
    """``value`` where the condition holds for it and null elsewhere, evaluating ``value`` a single time."""
    return F.get(F.filter(F.array(value), holds), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """``value`` as a generator of one row, to be selected as a column.

    A filter on an ordinary column is pushed toward the scan with its own copy of the expression. It cannot be pushed
    through a generator.
    """
    return F.explode(F.array(value))

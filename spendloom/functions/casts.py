"""Conversions of text cells that give null for a bad cell, whatever ``spark.sql.ansi.enabled`` says.

Each cast stands behind a pattern. That rejects what Java's parsers would let through (``1.5f``, ``0x1p3``), and
spares ``try_cast`` from throwing and catching an exception for each of the many empty cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _matches_pattern(cell: Column, pattern: str) -> Column:
    """Check whether the value fully matches ``pattern``, ignoring surrounding ASCII whitespace.

    The pattern is wrapped in an atomic group to prevent excessive backtracking.
    """
    return cell.rlike(rf"\A(?>\s*(?:{pattern})\s*)\z")


def is_blank(cell: Column) -> Column:
    """Check whether the value is empty or contains only ASCII whitespace."""
    return _matches_pattern(cell, "")


def to_float(cell: Column) -> Column:
    """Parse decimal or scientific notation, ``NaN`` or ``Infinity`` as the nearest 32-bit float."""
    return F.when(
        _matches_pattern(cell, rf"[+-]?(?:{_UNSIGNED_NUMBER_PATTERN}|NaN|Infinity)"),
        cell.try_cast("float"),
    )


def to_int(cell: Column) -> Column:
    """Parse decimal notation (no exponent) as an int, truncating toward zero. Return null on 32-bit overflow."""
    int_part = F.substring_index(cell, ".", 1).try_cast("int")
    return F.when(_matches_pattern(cell, r"[+-]?[0-9]+\.?[0-9]*"), int_part).when(
        _matches_pattern(cell, r"[+-]?\.[0-9]+"), 0
    )


def has_fraction(cell: Column) -> Column:
    """Check whether a value in decimal notation has a non-zero fractional part."""
    return cell.rlike(r"\.0*+[1-9]")


def to_boolean(cell: Column) -> Column:
    """Parse the boolean strings that Spark accepts, ignoring case."""
    is_false = (cell == "0") | _matches_pattern(cell, "(?i)0|false|f|no|n")
    return F.when(is_false, False).when(
        _matches_pattern(cell, "(?i)1|true|t|yes|y"), True
    )


def to_decimal(cell: Column, precision: int, scale: int) -> Column:
    """Parse decimal or scientific notation exactly, then round half away from zero. Return null on overflow."""
    decimal_type = f"decimal({precision},{scale})"
    # Check the magnitude as a double first so extreme exponents (0e99, 1e-999999999) never reach the decimal parser.
    magnitude = F.abs(
        F.when(
            _matches_pattern(cell, f"[+-]?{_UNSIGNED_NUMBER_PATTERN}"),
            cell.try_cast("double"),
        )
    )
    rounds_to_zero = magnitude < 0.1 ** (scale + 1)
    may_fit = magnitude < 10.0**precision
    return F.when(rounds_to_zero, F.lit(0).cast(decimal_type)).when(
        may_fit, cell.try_cast(decimal_type)
    )


_CONVERSIONS = {
    "string": lambda cell: cell,
    "float": to_float,
    "int": to_int,
    "boolean": to_boolean,
}


def cast_to_type(cell: Column, target_type: str) -> Column:
    """Cast the value to a type in the published schema: ``string``, ``float``, ``int`` or ``boolean``."""
    return _CONVERSIONS[target_type](cell)

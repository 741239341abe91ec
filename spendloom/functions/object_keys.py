"""Object key helpers for identifying page files and parsing their offset ranges and fetch dates."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pages are stored as {PAGE_FOLDER}spending_data_{start}_{end}_{YYYY-MM-DD}.json; the oldest ones have no date.
PAGE_FOLDER = "drugs/spending_data/"
PAGE_STEM = "spending_data_"
_PAGE_NAME_PATTERN = rf"\A{PAGE_STEM}([0-9]{{1,18}})_([0-9]{{1,18}})(?:_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}))?\.json\z"


def file_name(key: Column) -> Column:
    """Return the part of the key after the last slash."""
    return F.substring_index(key, "/", -1)


def page_name(start_offset: Column, end_offset: Column, run_date: dt.date) -> Column:
    """Build the file name for the page from ``start_offset`` (inclusive) to ``end_offset`` (exclusive)."""
    return F.format_string(
        f"{PAGE_STEM}%d_%d_{run_date.isoformat()}.json", start_offset, end_offset
    )


def is_page_file(key: Column, folder: str = PAGE_FOLDER) -> Column:
    """Check whether the key refers to a ``.json`` file directly under ``folder``."""
    return key.endswith(".json") & (F.concat(F.lit(folder), file_name(key)) == key)


def _extract_name_part(key: Column, group: int) -> Column:
    return F.nullif(
        F.regexp_extract(file_name(key), _PAGE_NAME_PATTERN, group), F.lit("")
    )


def parse_start_offset(key: Column) -> Column:
    """Parse the inclusive start offset from a page file name. Return null if the name is malformed."""
    return _extract_name_part(key, 1).cast("bigint")


def parse_end_offset(key: Column) -> Column:
    """Parse the exclusive end offset from a page file name. Return null if the name is malformed."""
    return _extract_name_part(key, 2).cast("bigint")


def named_date(key: Column) -> Column:
    """Parse the date from a well-formed page file name. Return null if the date is missing or invalid."""
    date = _extract_name_part(key, 3).try_cast("date")
    return F.when(F.year(date) >= dt.MINYEAR, date)


def claimed_end(key: Column) -> Column:
    """Parse the end offset from the fourth ``_``-delimited field of a file name. Return null if it is not an integer.

    This is deliberately more lenient than ``parse_end_offset``: an extract must not refetch offsets recorded in any
    object's name, even a renamed or temporary one.
    """
    field = F.substring_index(
        F.split_part(file_name(key), F.lit("_"), F.lit(4)), ".", 1
    )
    return F.when(field.rlike(r"\A *[+-]?[0-9]+ *\z"), field.try_cast("bigint"))


def key_of_path(path: Column) -> Column:
    """Convert a path to an object key by stripping its ``scheme://bucket/`` prefix."""
    return F.regexp_replace(path, r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/]+/", "")

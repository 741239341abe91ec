"""Word tokenisation and name normalisation for fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR = " "


def split_words(text: Column) -> Column:
    """Split text on single spaces, keeping empty tokens."""
    return F.split(text, WORD_SEPARATOR)


def is_non_empty(name: Column) -> Column:
    """Check whether a name is neither null nor empty."""
    return name.isNotNull() & (name != "")


def fold(name: Column) -> Column:
    """Normalise a name by lowercasing it and keeping only Unicode letters and decimal digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]++", "")

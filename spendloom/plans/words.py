"""Word counts over a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.text import split_words
from spendloom.operators.frequent import frequent_words
from spendloom.sources.tables import read_table

FREQUENT_SHARE = 0.002
_COUNTERS = 10_000


def count_words(documents: DataFrame) -> DataFrame:
    """Return the exact ``count`` of each ``word`` in the ``text`` column. Tasks pre-aggregate before the shuffle."""
    return (
        documents.select(F.explode(split_words(F.col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how often each word occurs in the documents. Words are delimited by single spaces."""
    return count_words(read_table(spark, tables_dir, "documents"))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the words that make up 0.2% or more of the documents, without counting the whole vocabulary."""
    return frequent_words(
        read_table(spark, tables_dir, "documents"), FREQUENT_SHARE, _COUNTERS
    )

"""Pipeline that turns raw documents into a tokenised training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last preserve
the schema of ``docs``, so any intermediate table can be inspected or used to resume the pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import bpe
from spendloom.llm.frames import in_small_batches, temp_column_name, stored
from spendloom.llm.jaccard import drop_near_duplicates
from spendloom.llm.line_templates import LineTemplates
from spendloom.llm.quality import score_quality
from spendloom.llm.queries import (
    plan_corpus_mix,
    fit_corpus_quality_model,
    load_corpus_tokenizer,
    read_corpus_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all of them if none is labelled."""
    model = fit_corpus_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    packed_df, row_col = _pack_rows(docs)
    return (
        score_quality(in_small_batches(packed_df), model)
        .filter("predicted = 1")
        .select(f"{row_col}.*")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template from all but the first document with it, and update ``n_chars``.

    A document is dropped only if this removes all of its words. Null and empty texts pass through unchanged.
    """
    packed_df, row_col = _pack_rows(docs)
    cleaned_df = LineTemplates.of(packed_df).drop_lines(keep_first=True)
    cleaned_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cleaned_df.select(
        *(updates.get(name, F.col(row_col)[name]).alias(name) for name in docs.columns)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs, width=5, min_percent=75)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix, with one row each time a document is sampled. Skip documents with no words."""
    packed_df, row_col = _pack_rows(docs)
    return plan_corpus_mix(packed_df).documents().select(f"{row_col}.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, packed as little-endian 32-bit integers, and whether the round trip is lossless."""
    return bpe.round_trip(in_small_batches(docs), load_corpus_tokenizer()).selectExpr(
        "doc_id",
        "source",
        "length(packed_ids) DIV 4 AS n_tokens",
        "packed_ids",
        "decoded = binary(nvl(text, '')) AS is_lossless",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("source_mix", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """Select the operator input columns and pack the full row into a struct so added columns cannot overwrite it."""
    row_col = temp_column_name()
    return (
        docs.select("doc_id", "source", "text", F.struct("*").alias(row_col)),
        row_col,
    )

"""Queries that run each operator with its production parameters on a full table from the tables directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import bpe, language_id, mixing, quality, token_counts
from spendloom.llm.embedding_dedup import CosineJoin
from spendloom.llm.frames import word_count
from spendloom.llm.jaccard import JaccardJoin
from spendloom.llm.line_templates import LineTemplates
from spendloom.llm.neighbours import VectorIndex
from spendloom.llm.substring_dedup import remove_repeated_substrings
from spendloom.operators.joins import JoinSide
from spendloom.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet with all its columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the holdout set (one third of the corpus). False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def fit_corpus_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train a classifier on ``labels.quality``, excluding the holdout set."""
    train_labels = JoinSide.of(
        labels.filter(~is_held_out()).select("doc_id", "quality").dropna().distinct()
    )
    return quality.fit_quality_model(
        docs.select("doc_id", "text").join(train_labels.hinted(), "doc_id")
    )


def plan_corpus_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus word count, with cyclic source weights 3, 1, 2 and at most 2 epochs per source."""
    return mixing.mix_sources(
        docs,
        mixing.cyclic_weights([3, 1, 2]),
        word_count(),
        budget_share=1.5,
        max_epochs=2,
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the holdout set."""
    docs = read_corpus_table(spark, tables_dir)
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens kept when truncating to it."""
    return token_counts.length_histogram(
        read_corpus_table(spark, tables_dir), load_corpus_tokenizer()
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_corpus_mix(read_corpus_table(spark, tables_dir)).shares()


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_corpus_table(spark, tables_dir), load_corpus_tokenizer()
    ).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the holdout set."""
    docs = read_corpus_table(spark, tables_dir)
    scored = quality.score_quality(
        docs,
        fit_corpus_quality_model(docs, read_corpus_table(spark, tables_dir, "labels")),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of every twentieth embedding, excluding itself."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of embeddings linked by the same label and a cosine similarity of at least 0.98."""
    return CosineJoin.of(
        read_corpus_table(spark, tables_dir, "embeddings"), min_cosine=0.98
    ).classes()


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_repeated_substrings(
        read_corpus_table(spark, tables_dir), 400
    ).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "bigint(zeroifnull(octet_length(text)) - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 75% Jaccard similarity over five-word shingles."""
    return JaccardJoin.of(
        read_corpus_table(spark, tables_dir), width=5, min_percent=75
    ).classes()


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines whose template appears in at least five distinct texts."""
    cleaned = LineTemplates.of(
        read_corpus_table(spark, tables_dir), min_docs=5
    ).drop_lines()
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")

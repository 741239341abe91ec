"""End-to-end tests for the corpus queries and pipeline, using synthetic junk text, duplicates and boilerplate."""

import hashlib
import random
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendloom.llm import queries, queries_sql
from spendloom.llm.frames import stored
from spendloom.sources.tables import table_path
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents, random_text, random_words
from tests.llm.test_substring_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def database(generated_tables):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels"):
        connection.read_parquet(table_path(generated_tables, name)).create_view(name)
    return connection


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "near_duplicate_embeddings"]
)
def test_near_duplicates_match_sql(spark, generated_tables, database, name):
    assert_matches_sql(
        getattr(queries, name)(spark, generated_tables),
        getattr(queries_sql, name.upper()),
        database,
    )


@pytest.mark.parametrize(
    "query, predicted, truth",
    [
        (queries.document_languages, "lang_pred", "SELECT doc_id, lang FROM documents"),
        (queries.document_quality, "predicted", "SELECT doc_id, quality FROM labels"),
    ],
)
def test_classifiers_are_accurate_on_held_out_split(
    spark, generated_tables, database, query, predicted, truth
):
    truth, predictions = (
        dict(database.sql(truth).fetchall()),
        query(spark, generated_tables).collect(),
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    hits = [
        row[predicted] == truth[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in truth
    ]
    assert sum(hits) >= 0.98 * len(hits) > 0


def test_nearest_neighbours_meet_recall_target(spark, generated_tables, database):
    exact = database.sql(
        """
        SELECT q.vec_id, e.vec_id, list_inner_product(q.embedding::DOUBLE[], e.embedding::DOUBLE[]) AS score
        FROM embeddings q JOIN embeddings e ON q.vec_id != e.vec_id WHERE q.vec_id % 20 = 0
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC) <= 20"""
    ).fetchall()
    nearest = queries.nearest_embeddings(spark, generated_tables).collect()
    scores = {(row.query_id, row.vec_id): row.score for row in nearest}
    hits = [
        scores.get((query_id, vec_id)) == pytest.approx(score, abs=1e-14)
        for query_id, vec_id, score in exact
    ]
    assert len(scores) == len(exact) and sum(hits) >= 0.9 * len(hits)


def test_digests_match_reference_implementations(
    spark, generated_tables, database, encoding
):
    ids, texts = zip(*database.sql("SELECT doc_id, text FROM documents").fetchall())
    expected_tokens = [
        (
            id_,
            len(tokens),
            sha256(struct.pack(f"<{len(tokens)}I", *tokens)),
            sha256(text.encode()),
        )
        for id_, text, tokens in zip(ids, texts, map(encoding.encode_ordinary, texts))
    ]
    assert_same_rows(queries.token_round_trip(spark, generated_tables), expected_tokens)
    expected_repeats = [
        (
            id_,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            sha256(retained),
        )
        for id_, text, (spans, retained) in zip(
            ids, texts, brute_force_dedup(texts, 400)
        )
    ]
    assert_same_rows(
        queries.repeated_substrings(spark, generated_tables), expected_repeats
    )


def write_corpus(spark, folder, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(table_path(folder, "documents"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        table_path(folder, "labels")
    )
    return folder


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, encoding):
    rng = random.Random(0)
    vocabulary = random_words(rng, 50)
    footer = "\nPage {} of the made-up archive"
    clean = {id_: " ".join(rng.choices(vocabulary, k=100)) for id_ in range(30)}
    texts = {id_: text + footer.format(id_) * (id_ < 10) for id_, text in clean.items()}
    texts |= {
        30: clean[20],
        31: clean[21] + " more",
        32: footer.format(32),
        33: None,
        34: "",
    }
    low_quality = {
        id_: random_text(rng, 50).replace(" ", "$$$ ") for id_ in range(40, 50)
    }
    rows = [
        (id_, text, [None, "a", "b"][id_ % 3])
        for id_, text in (texts | low_quality).items()
    ]
    folder = write_corpus(
        spark,
        str(tmp_path),
        [*rows, rows[22]],
        [(id_, int(id_ in texts)) for id_, *_ in rows],
    )

    docs = queries.read_corpus_table(spark, folder)
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, folder))
        results.append(docs.collect())
    filtered, without_boilerplate, deduplicated, mixed, tokenized = results

    assert {row.doc_id: row.text for row in filtered} == texts
    expected = {
        id_: text for id_, text in (texts | clean | {0: texts[0]}).items() if id_ != 32
    }
    assert {row.doc_id: row.text for row in without_boilerplate} == expected
    assert sorted(row.doc_id for row in deduplicated) == [*clean, 33, 34]
    words_before, words_mixed = (
        sum(len((row.text or "").split()) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert 0 <= 1.5 * words_before - words_mixed < len(texts[0].split())
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert all(
        row.n_chars == len(row.text) and row.score == row.epoch == "clash"
        for row in mixed
    )
    assert Counter(
        (row.doc_id, row.n_tokens, row.is_lossless) for row in tokenized
    ) == Counter(
        (row.doc_id, len(encoding.encode_ordinary(row.text)), True) for row in mixed
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path), [], [])).collect()
        == []
    )

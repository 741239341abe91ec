"""Brute-force reference implementations of the near-duplicate queries in DuckDB SQL."""

# Connected components, labelled by the lowest reachable id. ``links (one, other)`` must hold both edge directions.
_COMPONENTS = """
reached (id, via) AS (SELECT one, one FROM links UNION SELECT id, other FROM reached JOIN links ON one = via),
components AS (SELECT id, min(via) AS lowest FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
{_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE one != other AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
degrees AS (SELECT one AS vec_id, count(*) AS degree FROM links GROUP BY one),
{_COMPONENTS}
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(lowest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN components ON id = vec_id"""

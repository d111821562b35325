"""DuckDB reference queries for the exact corpus reports, used in tests to verify the Spark output.

The queries compare words and vectors directly, without hashing or prefiltering, so they are only
suitable for small tables. They assume unique ids.
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT ours.vec_id AS a, theirs.vec_id AS b
    FROM usable ours JOIN usable theirs ON ours.vec_id <> theirs.vec_id
    WHERE CASE WHEN len(ours.vector) = len(theirs.vector)
        THEN list_cosine_similarity(ours.vector, theirs.vector) >= 0.9 END
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reachable JOIN links ON other = a
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id,
    min(other) = vec_id AS kept
FROM reachable
GROUP BY vec_id
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS n
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER run AS shingle
    FROM words
    WINDOW run AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY n <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT ours.doc_id AS a, theirs.doc_id AS b, count(*) AS n_shared
    FROM shingles ours JOIN shingles theirs USING (shingle)
    GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes ours ON ours.doc_id = a JOIN sizes theirs ON theirs.doc_id = b
    WHERE 100 * n_shared >= 85 * (ours.n_shingles + theirs.n_shingles - n_shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS n
    FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, n + 49 <= n_words AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated
    FROM runs
), covered AS (
    SELECT doc_id, n, word, bool_or(repeated) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

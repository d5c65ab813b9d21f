"""DuckDB SQL equivalents of two corpus queries, run against views named after the tables."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item, text FROM documents
        UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
    )
), places AS (
    SELECT is_item, doc_id, item, hash(text) AS digest, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY is_item, doc_id, item, digest ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT DISTINCT * FROM places)
), occurrences AS (
    SELECT d.doc_id, d.place, 10 AS size, i.item
    FROM runs d JOIN runs i USING (run)
    WHERE i.is_item AND NOT d.is_item AND i.place + 9 <= i.n_words
    UNION ALL
    SELECT d.doc_id, d.place, i.n_words, i.item
    FROM runs d JOIN (FROM runs WHERE is_item AND n_words < 10 AND place = 1) i USING (word)
    WHERE NOT d.is_item AND starts_with(d.run, i.run)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS hit FROM occurrences)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND c.vec_id != q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10"""

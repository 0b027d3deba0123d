"""Brute-force DuckDB reference implementations of the corpus queries, used in tests."""

# The checksum is omitted because DuckDB has no CRC-32 function.
BALANCED_SHARDS = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 24 // (2 * sum(size) OVER ()))::INT AS shard FROM sized)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed"""

_REACHED = """
reached(one, other) AS (FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
{_REACHED}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       least(vec_id, min(other)) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN reached ON one = vec_id GROUP BY vec_id"""

JACCARD_NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(range(greatest(len(words) - 4, least(len(words), 1))),
                                                lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3],
                                                                    words[i + 4], words[i + 5]))) AS shingles
    FROM worded WHERE words IS NOT NULL),
tokens AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM tokens a JOIN tokens b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
{_REACHED}
SELECT doc_id, coalesce(max(len(shingles)), 0) AS n_shingles, least(doc_id, min(other)) AS component_id
FROM documents LEFT JOIN sets USING (doc_id) LEFT JOIN reached ON one = doc_id GROUP BY doc_id"""

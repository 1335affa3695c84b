"""Brute-force reference implementations of the ``queries`` that can be expressed in DuckDB SQL."""

NEAREST_VECTORS = """
WITH rows AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
  FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
  SELECT asked.vec_id AS query_id, other.vec_id,
    list_dot_product(asked.weights, other.weights)::BIGINT AS score
  FROM rows asked JOIN rows other ON asked.vec_id % 50 = 0 AND asked.vec_id <> other.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
  vec_id, score
FROM scores QUALIFY rank <= 5"""

GROUP_NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
sets AS (
  SELECT doc_id, list_distinct(list_transform(
    range(greatest(len(words) - 2, least(len(words), 1))),
    lambda n: concat_ws(' ', words[n + 1], words[n + 2], words[n + 3]))) AS shingles
  FROM texts),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
  SELECT one.doc_id AS source, other.doc_id AS target FROM held one JOIN held other USING (shingle)
  GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, target FROM reach JOIN links ON reached = source)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id
FROM sets JOIN reach USING (doc_id) GROUP BY ALL"""

-- uses: lowered_documents
-- Every two documents that share a shingle are compared, by the shingles' own text.
WITH RECURSIVE placed_words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
  FROM (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents
  )
), shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
  FROM placed_words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM lowered_documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
  FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
  SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
), reached AS (
  SELECT doc_id, doc_id AS other FROM sizes
  UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL

-- uses: lowered_documents lowered_items
-- BM25 in whole numbers, for every document that shares a term with an item.
WITH term_counts AS (
  SELECT is_item, id, term, count(*) AS tf
  FROM (
    SELECT is_item, id,
           unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
      SELECT false AS is_item, doc_id AS id, text FROM lowered_documents
      UNION ALL SELECT true, item_id, text FROM lowered_items
    )
  )
  GROUP BY ALL
), postings AS (
  SELECT id AS doc_id, term, tf, (sum(tf) OVER (PARTITION BY id))::BIGINT AS n,
         count(*) OVER (PARTITION BY term) AS df
  FROM term_counts WHERE NOT is_item
), corpus AS (
  SELECT count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings
), impacts AS (
  SELECT doc_id, term,
         floor(1000 * ln((2 * n_documents + 2)::DOUBLE / (2 * df + 1)))::BIGINT
         * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_documents // n_terms))) AS impact
  FROM postings, corpus
), scores AS (
  SELECT id AS item_id, doc_id, sum(tf * impact)::BIGINT AS score
  FROM term_counts JOIN impacts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20

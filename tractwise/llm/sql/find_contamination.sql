-- uses: lowered_documents lowered_items
-- Every run of a document's words that is as long as some window is looked up by its text.
WITH worded AS (
  SELECT is_item, id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (
    SELECT false AS is_item, doc_id AS id, text FROM lowered_documents
    UNION ALL SELECT true, item_id, text FROM lowered_items
  )
), widths AS (
  SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), placed_words AS (
  SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
  FROM worded
), runs AS (
  SELECT *, list(word) OVER (
    PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
  ) AS run
  FROM placed_words
), windows AS (
  SELECT DISTINCT id AS item_id, run FROM runs WHERE is_item AND place <= greatest(n - 12, 1)
), hit_words AS (
  SELECT id, item_id, unnest(range(place, place + width)) AS hit
  FROM (
    SELECT id, place, width, run[:width] AS run FROM runs, widths
    WHERE NOT is_item AND place + width - 1 <= n
  ) JOIN windows USING (run)
), hits AS (
  SELECT id, count(DISTINCT hit) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
  FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item

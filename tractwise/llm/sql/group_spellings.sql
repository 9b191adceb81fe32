-- uses: lowered_documents
-- Near words meet in what is left of them when one code point is deleted.
WITH RECURSIVE words AS (
  SELECT word, count(*) AS n
  FROM (
    SELECT unnest(regexp_extract_all(text, '[a-z\x{C0}-\x{FF}]+')) AS word FROM lowered_documents
  )
  GROUP BY word HAVING length(word) >= 5 AND n >= 3
), deletions AS (
  SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
  FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
  SELECT a.word, b.word AS other FROM deletions a JOIN deletions b USING (place, rest)
  WHERE a.word != b.word
  UNION SELECT word, rest FROM deletions
  UNION SELECT rest, word FROM deletions
), best AS (
  SELECT near.word, count(*) AS n_near, max(n) AS best_n,
         first(other ORDER BY n DESC, other) AS best_word
  FROM near JOIN words ON words.word = other GROUP BY near.word
), forms AS (
  SELECT word, if(best_n >= 2 * n, best_word, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
         if(best_n >= 2 * n, best_n, NULL) AS form_n
  FROM words LEFT JOIN best USING (word)
), followed AS (
  SELECT word, word AS root, form AS onward FROM forms
  UNION ALL
  SELECT followed.word, forms.word, form FROM followed JOIN forms ON forms.word = onward
)
SELECT word, form, root, n, n_near, form_n
FROM forms JOIN followed USING (word) WHERE onward IS NULL

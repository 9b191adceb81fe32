-- uses: eligible_schools identified_documents
WITH ids AS (
  SELECT 'indicator_sheets' AS source_table, co_entidade AS id FROM indicator_sheets
  UNION SELECT 'yearly_indicators', id_escola FROM yearly_indicators
  UNION SELECT 'known_coordinates', co_entidade FROM known_coordinates
  UNION SELECT 'directories', codigo FROM directories WHERE tipo = 'escola'
  UNION SELECT 'published_schools', school_id FROM identified_documents
)
SELECT source_table, count(co_entidade) AS in_both,
       (SELECT count(*) FROM eligible_schools) - count(co_entidade) AS left_only,
       count(id) - count(co_entidade) AS right_only
FROM ids LEFT JOIN eligible_schools ON id = co_entidade GROUP BY source_table

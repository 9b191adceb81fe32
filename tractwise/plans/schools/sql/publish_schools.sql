-- uses: loadable_documents
WITH matches AS (
  SELECT n.escola_id_inep, o.doc_id
  FROM loadable_documents n
  JOIN published_schools o ON n.escola_id_inep IN (o.escola_id_inep, o.co_entidade)
)
SELECT escola_id_inep, NULL::VARCHAR AS co_entidade,
       if(count(doc_id) = 0, 'inserted', 'replaced') AS outcome, escola_nome, total_alunos,
       NULL::DOUBLE AS inse_valor, count(doc_id) AS replaced_docs
FROM loadable_documents LEFT JOIN matches USING (escola_id_inep)
GROUP BY escola_id_inep, escola_nome, total_alunos
UNION ALL
SELECT escola_id_inep, co_entidade, 'kept', escola_nome, matriculas.totalAlunos, inse_valor, 0
FROM published_schools ANTI JOIN matches USING (doc_id)
WHERE concat(escola_id_inep, co_entidade) != ''

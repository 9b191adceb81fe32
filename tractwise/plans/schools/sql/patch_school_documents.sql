-- uses: identified_documents
WITH updates AS (
  SELECT co_entidade AS school_id,
         {escola_nome: $trim(no_entidade), estado_sigla: sg_uf,
          total_alunos: list_sum([$whole(qt_mat_inf), $whole(qt_mat_fund), $whole(qt_mat_med),
                                  $whole(qt_mat_eja)])::BIGINT} AS fresh
  FROM school_census WHERE $regional(sg_uf)
), documents AS (
  SELECT doc_id, school_id,
         {escola_nome: escola_nome, estado_sigla: estado_sigla, total_alunos: matriculas.totalAlunos}
           AS held
  FROM identified_documents
)
SELECT doc_id, school_id,
       CASE WHEN fresh IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted'
            WHEN fresh IS DISTINCT FROM held THEN 'modified' ELSE 'unchanged' END AS outcome,
       unnest(coalesce(fresh, held))
FROM documents FULL JOIN updates USING (school_id)

-- uses: eligible_schools school_results identified_documents
WITH updates AS (
  SELECT co_entidade AS school_id, r.* EXCLUDE (co_entidade)
  FROM eligible_schools LEFT JOIN school_results r USING (co_entidade)
)
SELECT doc_id, school_id,
       CASE WHEN n.school_id IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted'
            ELSE 'patched' END AS outcome,
       coalesce(n.inse_valor, o.inse_valor) AS inse_valor,
       coalesce(n.inse_classificacao, o.inse_classificacao) AS inse_classificacao,
       coalesce(n.ideb_anos_iniciais, o.ideb_anos_iniciais) AS ideb_anos_iniciais,
       coalesce(n.ideb_meta_anos_iniciais, o.ideb_meta_anos_iniciais) AS ideb_meta_anos_iniciais,
       coalesce(n.ideb_anos_finais, o.ideb_anos_finais) AS ideb_anos_finais,
       coalesce(n.ideb_meta_anos_finais, o.ideb_meta_anos_finais) AS ideb_meta_anos_finais
FROM identified_documents o FULL JOIN updates n USING (school_id)

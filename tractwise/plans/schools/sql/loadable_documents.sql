-- uses: school_documents
SELECT * FROM school_documents WHERE escola_id_inep != '' AND longitude IS NOT NULL
QUALIFY co_entidade = max(co_entidade) OVER (PARTITION BY escola_id_inep)

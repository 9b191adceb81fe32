-- uses: eligible_schools latest_yearly_rows
SELECT co_entidade, coalesce(records, 0) AS records, row_no, ano, rede,
       nullif($finite(atu_ef_anos_iniciais), 0) AS atu_ef_anos_iniciais,
       $finite(taxa_aprovacao_ef_anos_iniciais) AS taxa_aprovacao_ef_anos_iniciais,
       $finite(tdi_ef_anos_finais) AS tdi_ef_anos_finais
FROM eligible_schools LEFT JOIN latest_yearly_rows ON id_escola = co_entidade

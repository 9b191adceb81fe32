WITH lasts AS (
  SELECT * FROM indicator_sheets QUALIFY row_no = max(row_no) OVER (PARTITION BY fonte, co_entidade)
)
SELECT co_entidade,
       max($number(inse_valor_absoluto)) FILTER (fonte = 'inse') AS inse_valor,
       max(nullif(inse_classificacao, '--')) FILTER (fonte = 'inse') AS inse_classificacao,
       max($number(vl_observado_2023)) FILTER (fonte = 'ideb_ai') AS ideb_anos_iniciais,
       max($number(vl_meta_2023)) FILTER (fonte = 'ideb_ai') AS ideb_meta_anos_iniciais,
       max($number(vl_observado_2023)) FILTER (fonte = 'ideb_af') AS ideb_anos_finais,
       max($number(vl_meta_2023)) FILTER (fonte = 'ideb_af') AS ideb_meta_anos_finais
FROM lasts GROUP BY co_entidade

-- uses: eligible_schools area_profiles
WITH schools AS (
  SELECT $whole(co_municipio) AS code, coalesce($whole(COLUMNS('^(in_|qt_mat|tp_localizacao)')), 0)
  FROM eligible_schools
)
SELECT cd_area AS cd_mun, uf, total_populacao, media_moradores_por_domicilio, pct_criancas_0_9,
       pct_idosos_60_mais, pct_preta_parda, pct_agua_rede_geral, pct_esgoto_rede_geral,
       pct_lixo_coletado, taxa_analfabetismo_15_mais, pct_responsavel_feminino,
       count(*) AS total_escolas, sum(qt_mat_fund)::BIGINT AS total_matriculas_fund,
       sum(qt_mat_eja)::BIGINT AS mat_eja,
       count(*) FILTER (tp_localizacao = 2) / count(*) * 100 AS pct_escolas_rurais,
       count(*) FILTER (in_internet = 1) / count(*) * 100 AS pct_escola_internet,
       count(*) FILTER (in_biblioteca = 1) / count(*) * 100 AS pct_escola_biblioteca,
       count(*) FILTER (in_laboratorio_informatica = 1) / count(*) * 100 AS pct_escola_lab_info,
       count(*) FILTER (in_agua_potavel = 1) / count(*) * 100 AS pct_escola_agua,
       count(*) FILTER (in_esgoto_rede_publica = 1) / count(*) * 100 AS pct_escola_esgoto,
       count(*) FILTER (in_lixo_servico_coleta = 1) / count(*) * 100 AS pct_escola_lixo
FROM area_profiles JOIN schools ON code = $whole(cd_area)
WHERE nivel = 'municipio' GROUP BY ALL

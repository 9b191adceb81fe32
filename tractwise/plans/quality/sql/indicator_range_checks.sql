-- uses: indicator_values
WITH ranges(indicator, low, high) AS (
  VALUES ('total_populacao', 800, 3000000), ('media_moradores_por_domicilio', 1.5, 5),
         ('pct_criancas_0_9', 3, 25), ('pct_idosos_60_mais', 5, 35), ('pct_preta_parda', 5, 98),
         ('pct_agua_rede_geral', 0, 100), ('pct_esgoto_rede_geral', 0, 100),
         ('pct_lixo_coletado', 0, 100), ('taxa_analfabetismo_15_mais', 1, 45),
         ('pct_responsavel_feminino', 20, 80)
)
SELECT indicator, count(v) AS checked, count(*) FILTER (v < low) AS below,
       count(*) FILTER (v > high) AS above,
       coalesce(array_to_string(min(cd_area, 3) FILTER (v < low), ','), '') AS examples_below,
       coalesce(array_to_string(min(cd_area, 3) FILTER (v > high), ','), '') AS examples_above,
       CASE WHEN checked = 0 THEN 'empty' WHEN below + above > 0 THEN 'warning' ELSE 'ok' END AS status
FROM ranges LEFT JOIN (SELECT * FROM indicator_values WHERE nivel = 'municipio') USING (indicator)
GROUP BY indicator

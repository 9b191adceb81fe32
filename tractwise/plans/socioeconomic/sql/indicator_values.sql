-- uses: area_profiles
SELECT nivel, cd_area, uf, people, indicator, v::DOUBLE AS v,
       indicator IN ('pct_criancas_0_9', 'pct_idosos_60_mais', 'pct_preta_parda',
                     'pct_agua_rede_geral', 'pct_esgoto_rede_geral', 'pct_lixo_coletado',
                     'taxa_analfabetismo_15_mais', 'pct_responsavel_feminino') AS main_rate,
       main_rate OR indicator IN ('total_populacao', 'media_moradores_por_domicilio') AS main
FROM (SELECT *, total_populacao AS people FROM area_profiles)
UNPIVOT INCLUDE NULLS (v FOR indicator IN (COLUMNS('^(total|media|pct|razao|taxa|obitos)_')))

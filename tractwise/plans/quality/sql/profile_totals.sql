-- uses: area_profiles
SELECT nivel, count(*) AS areas, coalesce(sum(total_populacao), 0)::BIGINT AS population,
       avg(COLUMNS(['pct_criancas_0_9', 'pct_idosos_60_mais', 'pct_preta_parda',
                    'pct_agua_rede_geral', 'pct_esgoto_rede_geral', 'pct_lixo_coletado',
                    'taxa_analfabetismo_15_mais', 'pct_responsavel_feminino']))
FROM area_profiles GROUP BY nivel

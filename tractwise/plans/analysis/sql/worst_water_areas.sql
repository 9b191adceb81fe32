SELECT nivel, (row_number() OVER (PARTITION BY nivel ORDER BY water, cd_area))::INT AS place,
       cd_area, nome, water AS pct_agua_rede_geral, socioeconomico.populacao.total AS populacao_total
FROM (SELECT *, socioeconomico.saneamento.pctAguaRedeGeral AS water FROM published_areas)
WHERE isfinite(water) QUALIFY place <= 5

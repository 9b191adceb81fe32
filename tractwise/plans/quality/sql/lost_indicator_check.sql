-- uses: indicator_values
SELECT nivel, cd_area, indicator,
       CASE indicator
         WHEN 'total_populacao' THEN socioeconomico.populacao.total
         WHEN 'pct_agua_rede_geral' THEN socioeconomico.saneamento.pctAguaRedeGeral
         WHEN 'pct_esgoto_rede_geral' THEN socioeconomico.saneamento.pctEsgotoRedeGeral
         WHEN 'pct_lixo_coletado' THEN socioeconomico.saneamento.pctLixoColetado
         WHEN 'taxa_analfabetismo_15_mais' THEN socioeconomico.educacaoPopulacao.taxaAnalfabetismo15Mais
       END AS old_value
FROM published_areas JOIN indicator_values USING (nivel, cd_area)
WHERE v IS NULL AND isfinite(old_value)

SELECT cd_area, nome, cd_municipio,
       $finite(socioeconomico.educacaoPopulacao.taxaAnalfabetismo15Mais) AS taxa_analfabetismo_15_mais,
       $finite(socioeconomico.saneamento.pctEsgotoRedeGeral) AS pct_esgoto_rede_geral,
       educacao.totalEscolas AS total_escolas, $finite(educacao.pctComInternet) AS pct_com_internet
FROM published_areas
WHERE nivel = 'bairro' AND taxa_analfabetismo_15_mais > 15 AND pct_esgoto_rede_geral < 30

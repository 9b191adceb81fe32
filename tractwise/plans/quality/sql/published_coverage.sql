-- uses: drawn_documents
SELECT nivel, count(cd_area) AS documents, count(educacao) AS with_educacao,
       count(socioeconomico) AS with_socioeconomico,
       count(educacao) FILTER (socioeconomico IS NOT NULL) AS with_both,
       count(*) FILTER (drawn) AS with_geometry,
       count(*) FILTER (coalesce(total_escolas, pct_com_internet, ano_referencia) IS NOT NULL
                        OR populacao IS NOT NULL) AS with_legacy,
       coalesce(sum(socioeconomico.populacao.total), 0)::BIGINT AS population
FROM (SELECT unnest(['municipio', 'bairro', 'setor']) AS nivel)
LEFT JOIN drawn_documents USING (nivel) GROUP BY nivel

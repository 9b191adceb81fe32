-- uses: area_profiles current_boundaries drawn_documents
WITH updates AS (
  SELECT area_profiles.*, drawn AND nivel != 'municipio' AS drawn
  FROM area_profiles LEFT JOIN current_boundaries USING (nivel, cd_area)
)
SELECT nivel, cd_area,
       CASE WHEN n.nivel IS NULL THEN 'kept' WHEN o.nivel IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome,
       coalesce(if(nivel = 'bairro', nm_bairro, NULL), nome) AS nome,
       if(o.nivel IS NULL AND nivel != 'municipio', cd_mun, cd_municipio) AS cd_municipio,
       if(o.nivel IS NULL, n.uf, o.uf) AS uf,
       coalesce(n.drawn OR o.drawn, false) AS has_geometry,
       coalesce(n.ano_referencia, socioeconomico.anoReferencia) AS ano_referencia,
       if(n.nivel IS NULL, socioeconomico.populacao.total, total_populacao) AS populacao_total,
       if(n.nivel IS NULL, socioeconomico.saneamento.pctAguaRedeGeral, pct_agua_rede_geral)
         AS pct_agua_rede_geral,
       if(n.nivel = 'municipio', NULL, o.ano_referencia) AS legacy_ano_referencia,
       educacao.totalEscolas AS total_escolas
FROM drawn_documents o FULL JOIN updates n USING (nivel, cd_area)

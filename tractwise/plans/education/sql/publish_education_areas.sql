-- uses: education_by_municipality education_by_neighbourhood education_by_tract drawn_documents
WITH updates AS (
  SELECT 'municipio' AS nivel, municipio_id_ibge::VARCHAR AS cd_area, municipio AS nome, *
  FROM education_by_municipality
  UNION ALL BY NAME
  SELECT 'bairro' AS nivel, nm_bairro AS nome, * FROM education_by_neighbourhood
  UNION ALL BY NAME
  SELECT 'setor' AS nivel, nome_area AS nome, * FROM education_by_tract
), outlined AS (
  SELECT updates.*, drawn FROM updates LEFT JOIN current_boundaries USING (nivel, cd_area)
)
SELECT nivel, cd_area,
       CASE WHEN n.nivel IS NULL THEN 'kept' WHEN o.nivel IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome,
       if(n.nivel = 'municipio', n.nome, coalesce(n.nome, o.nome)) AS nome,
       coalesce(n.cd_mun, o.cd_municipio) AS cd_municipio, o.uf,
       coalesce(n.drawn OR o.drawn, false) AS has_geometry,
       if(n.nivel IS NULL, educacao.totalEscolas, n.total_escolas) AS total_escolas,
       if(n.nivel IS NULL, educacao.pctComInternet, n.pct_com_internet) AS pct_com_internet,
       if(n.nivel IS NULL, educacao.mediaIdebAnosIniciais, n.media_ideb_anos_iniciais)
         AS media_ideb_anos_iniciais,
       if(n.nivel IN ('municipio', 'setor'), NULL, o.total_escolas) AS legacy_total_escolas,
       socioeconomico.populacao.total AS populacao_total
FROM drawn_documents o FULL JOIN outlined n USING (nivel, cd_area)

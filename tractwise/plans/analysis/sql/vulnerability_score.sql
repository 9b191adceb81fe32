-- uses: cross_domain_values
WITH complete AS (
  SELECT * FROM cross_domain_values
  WHERE indicator IN ('taxa_analfabetismo_15_mais', 'pct_agua_rede_geral', 'pct_esgoto_rede_geral',
                      'pct_escola_esgoto')
  QUALIFY count(v) OVER (PARTITION BY cd_mun) = 4
), scaled AS (
  SELECT cd_mun, indicator, coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0) AS s
  FROM complete WINDOW w AS (PARTITION BY indicator)
), scored AS (
  SELECT cd_mun, avg(if(indicator LIKE 'taxa%', s, 1 - s)) * 100 AS score FROM scaled GROUP BY cd_mun
)
SELECT cd_mun, uf, total_populacao, score,
       row_number() OVER (ORDER BY round(score, 6) DESC, cd_mun) AS place, place <= 10 AS top_ten
FROM scored JOIN cross_domain_table USING (cd_mun)

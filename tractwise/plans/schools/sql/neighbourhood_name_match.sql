-- uses: current_boundaries
WITH written AS (
  SELECT co_entidade, $whole(co_municipio) AS code, $match_key(no_bairro) AS match_key
  FROM school_census
), official AS (
  SELECT cd_area, $whole(cd_mun) AS code, $match_key(nm_bairro) AS match_key
  FROM current_boundaries WHERE nivel = 'bairro'
)
SELECT co_entidade, match_key, count(cd_area) AS candidates, min(cd_area) AS cd_bairro
FROM written LEFT JOIN official USING (code, match_key)
WHERE match_key != '' GROUP BY ALL

-- uses: geocode_schools point_positions
WITH placed AS (
  SELECT co_entidade, nivel, cd_area, co_municipio, no_bairro, nm_bairro
  FROM geocode_schools JOIN eligible_schools USING (co_entidade)
  JOIN point_positions USING (longitude, latitude) JOIN current_boundaries USING (nivel, cd_area)
  WHERE inside
)
SELECT co_entidade, nivel, cd_area, co_municipio AS declared, cd_area AS found
FROM placed WHERE nivel = 'municipio' AND $whole(co_municipio) != $whole(cd_area)
UNION ALL
SELECT co_entidade, nivel, cd_area, no_bairro, nm_bairro
FROM placed WHERE nivel = 'bairro' AND $match_key(nm_bairro) != ''
  AND $match_key(no_bairro) NOT IN ('', $match_key(nm_bairro))

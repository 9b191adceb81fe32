-- uses: group_metrics
WITH labels AS (
  SELECT cd_area,
         any_value(no_municipio ORDER BY co_entidade) AS municipio,
         any_value(sg_uf ORDER BY co_entidade) AS sg_uf,
         sum(round(longitude * 1e15)::HUGEINT) FILTER (located) AS lon,
         sum(round(latitude * 1e15)::HUGEINT) FILTER (located) AS lat,
         count(*) FILTER (located) AS n
  FROM school_groups
  JOIN eligible_schools USING (co_entidade) JOIN geocode_schools USING (co_entidade, sg_uf)
  WHERE nivel = 'municipio' GROUP BY cd_area
)
SELECT cd_area::BIGINT AS municipio_id_ibge, municipio, sg_uf,
       round_even(round(lon / n / 1e8, 5), 0) / 1e7 AS centro_lon,
       round_even(round(lat / n / 1e8, 5), 0) / 1e7 AS centro_lat,
       cd_area IN (SELECT cd_area FROM current_boundaries WHERE nivel = 'municipio' AND drawn)
         AS has_geometry,
       m.* EXCLUDE (nivel, cd_area)
FROM labels JOIN group_metrics m USING (cd_area) WHERE nivel = 'municipio'

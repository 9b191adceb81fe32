-- uses: school_tract_assignment
WITH middles AS (
  SELECT cd_area AS cd_setor, radians((west + east) / 2) AS lon, radians((south + north) / 2) AS lat
  FROM current_boundaries
  WHERE nivel = 'setor' AND drawn AND cd_area NOT IN (SELECT cd_setor FROM school_tract_assignment)
)
SELECT cd_setor, nearest.co_entidade, nearest.distance_m
FROM (
  SELECT cd_setor, (
    SELECT min({distance_m: round(2 * 6378100 * asin(sqrt(
                  sin((radians(latitude) - lat) / 2) ** 2
                  + cos(lat) * cos(radians(latitude)) * sin((radians(longitude) - lon) / 2) ** 2)), 1),
                co_entidade: co_entidade})
    FROM geocode_schools WHERE located
  ) AS nearest
  FROM middles
)

-- uses: geocode_schools current_boundaries
WITH boxes AS (
  SELECT uf, min(west) AS west, max(east) AS east, min(south) AS south, max(north) AS north
  FROM current_boundaries WHERE nivel = 'setor' AND drawn GROUP BY uf
), strays AS (
  SELECT co_entidade, sg_uf, longitude, latitude,
         latitude BETWEEN west AND east AND longitude BETWEEN south AND north AS swapped,
         (SELECT min(b.uf) FROM boxes b
          WHERE longitude BETWEEN b.west AND b.east AND latitude BETWEEN b.south AND b.north) AS found_uf
  FROM geocode_schools JOIN boxes ON uf = sg_uf
  WHERE located AND NOT (longitude BETWEEN west AND east AND latitude BETWEEN south AND north)
)
SELECT co_entidade, sg_uf, longitude, latitude,
       CASE WHEN swapped THEN 'swapped' WHEN found_uf IS NULL THEN 'outside_region'
            ELSE 'other_state' END AS cause, found_uf
FROM strays

-- uses: current_boundaries boundary_edges
-- Every coordinate pair of the inputs against every current boundary whose box holds it.
-- The ray runs north here, where the job's runs east.
WITH points AS (
  SELECT longitude, latitude FROM known_coordinates
  UNION SELECT longitude, latitude FROM geocode_cache
  UNION SELECT longitude, latitude FROM postal_codes
), shifted AS (
  SELECT longitude, latitude, nivel, cd_area, uf,
         x1 - longitude AS ax, y1 - latitude AS ay, x2 - longitude AS cx, y2 - latitude AS cy
  FROM points
  JOIN current_boundaries ON longitude BETWEEN west AND east AND latitude BETWEEN south AND north
  JOIN boundary_edges USING (row_no)
)
SELECT longitude, latitude, nivel, cd_area, uf,
       bool_or(ax * cy = ay * cx AND ax * cx + ay * cy <= 0) AS on_edge,
       count(*) FILTER ((ax > 0) != (cx > 0) AND (ay * cx - ax * cy) / (cx - ax) > 0) % 2 = 1
         AND NOT on_edge AS inside
FROM shifted GROUP BY longitude, latitude, nivel, cd_area, uf

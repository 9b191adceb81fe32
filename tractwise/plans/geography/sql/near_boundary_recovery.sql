-- uses: school_tract_assignment
WITH strays AS (
  SELECT *, 111320 * cos(radians(latitude)) AS per_degree
  FROM geocode_schools ANTI JOIN school_tract_assignment USING (co_entidade) WHERE located
), measured AS (
  SELECT co_entidade, cd_area,
         (x1 - longitude) * per_degree AS ax, (y1 - latitude) * 111320 AS ay,
         (x2 - x1) * per_degree AS dx, (y2 - y1) * 111320 AS dy,
         if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))))
           AS t,
         round(sqrt((ax + t * dx) ** 2 + (ay + t * dy) ** 2), 3) AS distance_m
  FROM strays
  JOIN current_boundaries ON nivel = 'setor' AND latitude BETWEEN south - 0.001 AND north + 0.001
  JOIN boundary_edges USING (row_no)
)
SELECT co_entidade, first(cd_area ORDER BY distance_m, cd_area) AS cd_setor,
       min(distance_m) AS distance_m
FROM strays LEFT JOIN (SELECT * FROM measured WHERE distance_m <= 50) USING (co_entidade)
GROUP BY co_entidade

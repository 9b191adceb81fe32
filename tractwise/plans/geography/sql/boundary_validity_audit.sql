-- uses: boundary_edges
WITH crossing AS (
  SELECT DISTINCT row_no FROM boundary_edges e JOIN boundary_edges f USING (row_no)
  WHERE sign((e.x2 - e.x1) * (f.y1 - e.y1) - (e.y2 - e.y1) * (f.x1 - e.x1))
      * sign((e.x2 - e.x1) * (f.y2 - e.y1) - (e.y2 - e.y1) * (f.x2 - e.x1)) < 0
    AND sign((f.x2 - f.x1) * (e.y1 - f.y1) - (f.y2 - f.y1) * (e.x1 - f.x1))
      * sign((f.x2 - f.x1) * (e.y2 - f.y1) - (f.y2 - f.y1) * (e.x2 - f.x1)) < 0
)
SELECT row_no, nivel, cd_area, NOT drawn AS no_geometry,
       len([r FOR r IN rings IF r[1][:2] != r[-1][:2]])::INT AS open_rings,
       len(flatten([[i FOR i IN range(1, len(r)) IF r[i][:2] = r[i + 1][:2]] FOR r IN rings]))::INT
         AS repeated_vertices,
       len([r FOR r IN rings IF list_unique([p[:2] FOR p IN r]) < 3])::INT AS flat_rings,
       crossed AS crosses,
       drawn AND NOT crossed AND open_rings + repeated_vertices + flat_rings = 0 AS is_valid
FROM (
  SELECT *, coalesce(flatten(polygons), []) AS rings, row_no IN (FROM crossing) AS crossed
  FROM checked_boundaries
)

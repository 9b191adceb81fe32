-- uses: checked_boundaries
WITH rings AS (
  SELECT row_no, unnest(flatten(polygons)) AS ring FROM checked_boundaries
), ends AS (
  SELECT row_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
)
SELECT row_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ends

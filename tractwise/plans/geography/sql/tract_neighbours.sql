-- uses: current_boundaries
WITH corners AS (
  SELECT DISTINCT cd_area, unnest(vertices)[:2] AS vertex FROM current_boundaries WHERE nivel = 'setor'
)
SELECT DISTINCT a.cd_area AS cd_setor, b.cd_area AS neighbour
FROM corners a JOIN corners b USING (vertex)

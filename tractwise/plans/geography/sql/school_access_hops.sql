-- uses: tract_neighbours school_tract_assignment
WITH RECURSIVE reached(cd_setor, hops, source_setor) USING KEY (cd_setor) AS (
  SELECT DISTINCT cd_setor, 0, cd_setor
  FROM school_tract_assignment JOIN school_census USING (co_entidade)
  WHERE $whole(qt_mat_med) > 0
  UNION ALL
  SELECT neighbour, min(hops) + 1, min(source_setor)
  FROM reached JOIN tract_neighbours USING (cd_setor)
  WHERE neighbour NOT IN (SELECT cd_setor FROM recurring.reached)
  GROUP BY neighbour
)
SELECT * FROM (SELECT DISTINCT cd_setor FROM tract_neighbours) LEFT JOIN reached USING (cd_setor)

SELECT * EXCLUDE (stored, rings, points),
       coalesce(len(points) > 0 AND list_count(stored) = len(stored) AND list_count(rings) = len(rings)
                AND list_bool_and([$valid(p[1]; p[2]) AND list_count(p) = len(p) FOR p IN points]),
                false) AS drawn
FROM (
  SELECT *, geometria.coordinates AS stored, flatten(stored) AS rings, flatten(rings) AS points
  FROM published_areas
)

WITH listed AS (
  SELECT *, geometria.coordinates AS stored, flatten(stored) AS rings, flatten(rings) AS points,
         coalesce(len(points) > 0 AND list_count(stored) = len(stored) AND list_count(rings) = len(rings)
                  AND list_bool_and([$valid(p[1]; p[2]) AND list_count(p) = len(p) FOR p IN points]),
                  false) AS drawn
  FROM boundaries
)
SELECT * EXCLUDE (geometria, stored, rings, points),
       if(drawn, stored, NULL) AS polygons, if(drawn, points, NULL) AS vertices,
       list_min([p[1] FOR p IN vertices]) AS west, list_max([p[1] FOR p IN vertices]) AS east,
       list_min([p[2] FOR p IN vertices]) AS south, list_max([p[2] FOR p IN vertices]) AS north
FROM listed

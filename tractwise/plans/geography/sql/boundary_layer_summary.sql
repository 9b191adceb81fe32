-- uses: current_boundaries
SELECT nivel, uf, count(*) AS areas, count(*) FILTER (versions > 1) AS revised_areas,
       count(*) FILTER (NOT drawn) AS without_geometry, count(DISTINCT cd_mun) AS municipalities,
       count(*) FILTER (len(polygons) > 1) AS multi_polygons,
       coalesce(sum(list_sum([len(rings[2:]) FOR rings IN polygons])), 0)::BIGINT AS holes,
       coalesce(sum(len(vertices)), 0)::BIGINT AS vertices,
       min(west) AS min_lon, min(south) AS min_lat, max(east) AS max_lon, max(north) AS max_lat
FROM current_boundaries
JOIN (SELECT nivel, cd_area, count(*) AS versions FROM boundaries GROUP BY ALL) USING (nivel, cd_area)
GROUP BY nivel, uf

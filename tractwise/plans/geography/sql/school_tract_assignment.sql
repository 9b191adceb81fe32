-- uses: geocode_schools point_positions
SELECT co_entidade, cd_area AS cd_setor, cd_mun, uf
FROM geocode_schools JOIN point_positions USING (longitude, latitude)
JOIN current_boundaries USING (nivel, cd_area, uf)
WHERE nivel = 'setor' AND inside

-- uses: point_positions
SELECT cd_area AS cd_setor, count(*) AS addresses, max(row_no) AS last_row_no
FROM geocode_cache JOIN point_positions USING (longitude, latitude)
WHERE nivel = 'setor' AND inside AND endereco_completo IS NOT NULL
  AND row_no IN (SELECT max(row_no) FROM geocode_cache GROUP BY endereco_completo)
GROUP BY cd_area

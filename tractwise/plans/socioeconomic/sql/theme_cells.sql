SELECT nivel, tema, cd_area, cd_mun, nm_mun, nm_bairro, $number(COLUMNS('^v[0-9]+'))
FROM (
  SELECT COLUMNS('^[^v]'), replace(COLUMNS('^v[0-9]+'), ',', '.') FROM census_themes
  WHERE row_no IN (SELECT max(row_no) FROM census_themes GROUP BY nivel, tema, cd_area)
)

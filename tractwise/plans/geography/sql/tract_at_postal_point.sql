-- uses: point_positions socioeconomic_by_tract
WITH streets AS (
  SELECT row_no, cep, count(cd_area) AS tracts, min(cd_area) AS cd_setor
  FROM postal_codes
  LEFT JOIN (SELECT * FROM point_positions WHERE nivel = 'setor' AND (inside OR on_edge))
    USING (longitude, latitude)
  WHERE $valid(longitude; latitude) GROUP BY ALL
)
SELECT streets.*, total_populacao, pct_agua_rede_geral, taxa_analfabetismo_15_mais
FROM streets LEFT JOIN socioeconomic_by_tract ON cd_area = cd_setor

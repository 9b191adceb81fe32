-- uses: eligible_schools
WITH addressed AS (
  SELECT co_entidade, sg_uf,
         concat(ds_endereco, ', ', nu_endereco, ', ', no_bairro, ', ', no_municipio, ', ',
                sg_uf, ', ', co_cep) AS endereco_completo
  FROM eligible_schools
), known AS (
  SELECT * FROM known_coordinates
  QUALIFY row_no = max(row_no) OVER (PARTITION BY co_entidade) AND isfinite(latitude)
), cached AS (
  SELECT * FROM geocode_cache QUALIFY row_no = max(row_no) OVER (PARTITION BY endereco_completo)
), chosen AS (
  SELECT a.*,
         CASE WHEN k.row_no IS NOT NULL THEN 'known'
              WHEN c.row_no IS NOT NULL THEN 'cache' ELSE 'pending' END AS origin,
         if(k.row_no IS NULL, c.longitude, k.longitude) AS lon,
         if(k.row_no IS NULL, c.latitude, k.latitude) AS lat
  FROM addressed a
  LEFT JOIN known k USING (co_entidade)
  LEFT JOIN cached c USING (endereco_completo)
)
SELECT * EXCLUDE (lon, lat), $finite(lon) AS longitude, $finite(lat) AS latitude,
       $valid(lon; lat) AS located
FROM chosen

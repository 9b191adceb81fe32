-- uses: geocode_schools current_boundaries postal_entries
WITH boxes AS (
  SELECT uf, min(west) AS west, max(east) AS east, min(south) AS south, max(north) AS north
  FROM current_boundaries WHERE nivel = 'setor' AND drawn GROUP BY uf
), cached AS (
  SELECT * FROM geocode_cache QUALIFY row_no = max(row_no) OVER (PARTITION BY endereco_completo)
), schools AS (
  SELECT co_entidade, sg_uf, endereco_completo,
         nullif(regexp_replace(split_part(endereco_completo, ',', -1), '[^0-9]', '', 'g'), '') AS digits
  FROM geocode_schools
), offers AS (
  SELECT co_entidade, sg_uf, 1 AS place, 'kept' AS source, longitude, latitude FROM geocode_schools
  UNION ALL
  SELECT co_entidade, sg_uf, 2, 'cache', longitude, latitude
  FROM schools JOIN cached USING (endereco_completo)
  UNION ALL
  SELECT co_entidade, sg_uf, 3, 'directory', longitude, latitude
  FROM schools JOIN directories ON tipo = 'escola' AND codigo = co_entidade
  UNION ALL
  SELECT co_entidade, s.sg_uf, 4, 'geocoder', longitude, latitude
  FROM schools s JOIN postal_entries ON cep = repeat('0', 8 - length(digits)) || digits
), taken AS (
  SELECT * FROM offers LEFT JOIN boxes ON uf = sg_uf
  WHERE $valid(longitude; latitude)
    AND (uf IS NULL OR longitude BETWEEN west AND east AND latitude BETWEEN south AND north)
  QUALIFY row_number() OVER (PARTITION BY co_entidade ORDER BY place, longitude, latitude) = 1
)
SELECT co_entidade, g.sg_uf, coalesce(source, 'unresolved') AS outcome,
       CASE WHEN source = 'kept' THEN NULL WHEN located THEN 'outside_state'
            WHEN g.longitude = -999 OR g.latitude = -999 THEN 'placeholder'
            ELSE 'no_point' END AS problem,
       t.longitude, t.latitude
FROM geocode_schools g LEFT JOIN taken t USING (co_entidade)

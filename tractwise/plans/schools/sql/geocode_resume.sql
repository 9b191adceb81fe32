-- uses: geocode_schools postal_entries
WITH pending AS (
  SELECT DISTINCT endereco_completo,
         nullif(regexp_replace(split_part(endereco_completo, ',', -1), '[^0-9]', '', 'g'), '') AS digits
  FROM geocode_schools WHERE origin = 'pending'
)
SELECT endereco_completo, longitude, latitude, true AS is_new
FROM pending LEFT JOIN (SELECT * FROM postal_entries WHERE $valid(longitude; latitude))
  ON cep = repeat('0', 8 - length(digits)) || digits
UNION ALL
SELECT endereco_completo, $finite(longitude), $finite(latitude), false
FROM geocode_cache WHERE endereco_completo IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY endereco_completo)

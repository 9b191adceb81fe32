-- uses: postal_entries
WITH schools AS (
  SELECT co_entidade, nullif(regexp_replace(co_cep, '[^0-9]', '', 'g'), '') AS digits,
         repeat('0', 8 - length(digits)) || digits AS cep
  FROM school_census
)
SELECT co_entidade, cep, bairro AS bairro_cep, municipio AS municipio_cep, id_mundv AS id_mundv_cep,
       $finite(longitude) AS lon_cep, $finite(latitude) AS lat_cep
FROM schools LEFT JOIN postal_entries USING (cep)

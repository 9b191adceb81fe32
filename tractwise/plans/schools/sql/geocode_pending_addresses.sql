-- uses: geocode_schools
SELECT endereco_completo, count(*) AS schools, min(co_entidade) AS first_school,
       (SELECT count(*) FROM geocode_cache c WHERE c.endereco_completo = s.endereco_completo)
         AS cache_rows,
       bool_or(origin = 'pending') AS needs_lookup
FROM geocode_schools s WHERE NOT located GROUP BY endereco_completo

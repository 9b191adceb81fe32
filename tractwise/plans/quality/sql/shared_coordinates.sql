-- uses: geocode_schools
SELECT longitude, latitude, count(*) AS schools, count(DISTINCT endereco_completo) AS addresses,
       min(co_entidade) AS first_school
FROM geocode_schools WHERE located GROUP BY longitude, latitude HAVING addresses > 1

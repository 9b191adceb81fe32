-- uses: area_profiles census_input_gate
SELECT * EXCLUDE (nivel, nm_bairro, cd_mun),
       (SELECT bool_and(passed) FROM census_input_gate WHERE nivel = 'municipio') AS gate_passed
FROM area_profiles WHERE nivel = 'municipio'

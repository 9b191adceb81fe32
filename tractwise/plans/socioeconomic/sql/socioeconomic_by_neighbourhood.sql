-- uses: area_profiles
SELECT * EXCLUDE (nivel) FROM area_profiles WHERE nivel = 'bairro'

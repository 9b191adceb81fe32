-- uses: area_profiles
SELECT * EXCLUDE (nivel, nm_bairro) FROM area_profiles WHERE nivel = 'setor'

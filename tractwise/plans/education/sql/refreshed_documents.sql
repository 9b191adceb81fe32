-- uses: publish_education_areas
SELECT nivel, cd_area AS code, total_escolas, pct_com_internet, media_ideb_anos_iniciais
FROM publish_education_areas WHERE outcome != 'kept'

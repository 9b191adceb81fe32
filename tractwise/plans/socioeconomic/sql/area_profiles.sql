-- uses: census_population census_age_structure census_race census_sanitation
-- uses: census_literacy_family_deaths census_housing
SELECT nivel, cd_area, nm_bairro, cd_mun, nm_mun,
       ['MA', 'PI', 'CE', 'RN', 'PB', 'PE', 'AL', 'SE', 'BA'][try_cast(cd_area[2] AS INT)] AS uf,
       * EXCLUDE (nivel, cd_area, nm_bairro, cd_mun, nm_mun, total_domicilios_particulares),
       2022 AS ano_referencia, 'IBGE Censo Demográfico 2022' AS fonte
FROM (
  SELECT * FROM census_population
  FULL JOIN census_age_structure USING (nivel, cd_area)
  FULL JOIN census_race USING (nivel, cd_area)
  FULL JOIN census_sanitation USING (nivel, cd_area)
  FULL JOIN census_literacy_family_deaths USING (nivel, cd_area)
  FULL JOIN census_housing USING (nivel, cd_area)
)
LEFT JOIN (SELECT nivel, cd_area, nm_bairro, cd_mun, nm_mun FROM theme_cells WHERE tema = 'basico')
  USING (nivel, cd_area)
WHERE regexp_matches(cd_area, '^2[1-9]')

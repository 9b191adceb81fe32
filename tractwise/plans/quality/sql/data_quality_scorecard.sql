-- uses: coordinates_out_of_bounds school_indicator_records indicator_values
-- uses: population_reconciliation boundary_validity_audit
WITH towns AS (
  SELECT cd_area, count(v) = 30 AS complete FROM indicator_values WHERE nivel = 'municipio' GROUP BY ALL
), tests AS (
  SELECT 'located' AS metric, located AS ok FROM geocode_schools
  UNION ALL
  SELECT 'with_indicators', co_entidade IN (SELECT co_entidade FROM school_indicator_records)
  FROM geocode_schools
  UNION ALL
  SELECT 'in_state', co_entidade NOT IN (SELECT co_entidade FROM coordinates_out_of_bounds)
  FROM geocode_schools WHERE located
  UNION ALL
  SELECT 'complete_profile', complete FROM towns
  UNION ALL
  SELECT 'with_schools', $whole(cd_area) IN (SELECT $whole(co_municipio) FROM eligible_schools) FROM towns
  UNION ALL
  SELECT 'population_agrees',
         cd_area IN (SELECT cd_mun FROM population_reconciliation WHERE status = 'equal')
  FROM towns
  UNION ALL
  SELECT if(nivel = 'setor', 'valid_tracts', 'valid_neighbourhoods'), is_valid
  FROM boundary_validity_audit SEMI JOIN current_boundaries USING (row_no)
  WHERE nivel IN ('bairro', 'setor')
)
SELECT metric, count(*) AS checked, count(*) FILTER (ok) AS passed, passed / checked * 100 AS pct
FROM tests GROUP BY metric

-- uses: eligible_schools school_memberships
-- Every grouping that metrics are computed for. The level rede is state, ownership and zone.
SELECT * FROM (
  SELECT * FROM school_memberships
  UNION ALL
  SELECT co_entidade, 'municipio', $whole(co_municipio)::VARCHAR FROM eligible_schools
  UNION ALL
  SELECT co_entidade, 'rede', sg_uf || ' ' || $whole(tp_dependencia) || ' ' || $whole(tp_localizacao)
  FROM eligible_schools
)
WHERE cd_area IS NOT NULL

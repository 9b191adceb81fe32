-- uses: cross_domain_table
SELECT * FROM cross_domain_table
UNPIVOT INCLUDE NULLS (v FOR indicator IN (COLUMNS(* EXCLUDE (cd_mun, uf))))

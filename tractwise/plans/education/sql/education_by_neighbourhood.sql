-- uses: group_metrics
SELECT cd_area, nm_bairro, nm_mun, cd_mun, m.* EXCLUDE (nivel, cd_area)
FROM current_boundaries JOIN group_metrics m USING (nivel, cd_area) WHERE nivel = 'bairro'

-- uses: group_metrics
WITH tracts AS (
  SELECT *, lower($trim(nm_bairro)) NOT IN ('', 'nan') AS has_neighbourhood,
         lower($trim(nm_mun)) NOT IN ('', 'nan') AS has_municipality
  FROM current_boundaries WHERE nivel = 'setor'
)
SELECT cd_area, cd_mun, situacao,
       CASE WHEN has_neighbourhood THEN $trim(nm_bairro) WHEN has_municipality THEN $trim(nm_mun) END
         AS nome_area,
       coalesce(has_neighbourhood, false) AS tem_bairro_oficial,
       CASE cd_tipo WHEN '0' THEN 'comum' WHEN '1' THEN 'aglomerado_subnormal'
            WHEN '4' THEN 'embarcacao' WHEN '5' THEN 'aldeia_indigena' WHEN '6' THEN 'penitenciaria'
            WHEN '7' THEN 'asilo_orfanato' WHEN '8' THEN 'hospital_clinica'
            WHEN '9' THEN 'outro_especial' ELSE 'outro' END AS tipo_setor,
       m.* EXCLUDE (nivel, cd_area)
FROM tracts JOIN group_metrics m USING (nivel, cd_area)

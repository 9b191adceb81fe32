-- uses: eligible_schools geocode_schools school_indicator_records
WITH flags AS (
  SELECT co_entidade, header, NOT (cell = '' OR $whole(cell) IS NOT DISTINCT FROM 0) AS is_set
  FROM eligible_schools UNPIVOT (cell FOR header IN (COLUMNS('^in_')))
), facilities AS (
  SELECT co_entidade,
         bool_or(is_set) FILTER (header = 'in_internet') AS possui_internet,
         bool_or(is_set) FILTER (header = 'in_quadra_esportes_coberta'
                                 OR header = 'in_quadra_esportes' AND is_set) AS possui_quadra_esportes,
         bool_or(is_set) FILTER (header LIKE 'in_acessibilidade%' AND header NOT LIKE '%inexistente')
           AS accessible
  FROM flags GROUP BY co_entidade
)
SELECT co_entidade, $trim(co_entidade) AS escola_id_inep, $trim(no_entidade) AS escola_nome,
       $whole(s.co_municipio) AS municipio_id_ibge,
       ['Federal', 'Estadual', 'Municipal'][$whole(tp_dependencia)] AS dependencia_adm,
       CASE $whole(tp_localizacao) WHEN 1 THEN 'Urbana' WHEN 2 THEN 'Rural'
            ELSE $trim(tp_localizacao) END AS tipo_localizacao,
       list_sum([$whole(qt_mat_inf), $whole(qt_mat_fund), $whole(qt_mat_med), $whole(qt_mat_eja)])
         ::BIGINT AS total_alunos,
       $whole(qt_salas_utilizadas) AS salas_utilizadas, possui_internet, possui_quadra_esportes,
       coalesce(accessible, false) AS possui_acessibilidade_pcd,
       if(g.latitude IS NULL, NULL, g.longitude) AS longitude,
       if(g.longitude IS NULL, NULL, g.latitude) AS latitude,
       r.ano AS ano_referencia,
       upper(left($trim(r.localizacao), 1)) || lower(substr($trim(r.localizacao), 2))
         AS zona_localizacao,
       r.ideb AS ideb_anos_iniciais
FROM eligible_schools s
JOIN geocode_schools g USING (co_entidade)
LEFT JOIN facilities USING (co_entidade)
LEFT JOIN (SELECT * FROM school_indicator_records WHERE etapa = 'efi') r USING (co_entidade)

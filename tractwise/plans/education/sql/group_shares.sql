-- uses: school_groups
WITH counts AS (
  SELECT nivel, cd_area, count(*) AS n, sum(coalesce($whole(COLUMNS('^qt_mat')), 0)),
         sum(($whole(COLUMNS('^in_')) IS NOT DISTINCT FROM 1)::INT)
  FROM school_groups JOIN eligible_schools USING (co_entidade) GROUP BY nivel, cd_area
)
SELECT nivel, cd_area, n AS total_escolas,
       (qt_mat_inf + qt_mat_fund + qt_mat_med)::BIGINT AS total_matriculas,
       $share(in_agua_potavel; n) AS pct_com_agua_potavel,
       $share(in_energia_rede_publica; n) AS pct_com_energia_publica,
       $share(in_esgoto_rede_publica; n) AS pct_com_esgoto_rede_publica,
       $share(in_lixo_servico_coleta; n) AS pct_com_coleta_lixo,
       $share(in_internet; n) AS pct_com_internet,
       $share(in_internet_alunos; n) AS pct_com_internet_alunos,
       $share(in_biblioteca; n) AS pct_com_biblioteca,
       $share(in_laboratorio_informatica; n) AS pct_com_laboratorio_informatica,
       $share(in_laboratorio_ciencias; n) AS pct_com_laboratorio_ciencias,
       $share(in_quadra_esportes; n) AS pct_com_quadra_esportes,
       $share(in_cozinha; n) AS pct_com_cozinha,
       $share(in_refeitorio; n) AS pct_com_refeitorio,
       $share(in_acessibilidade_inexistente; n) AS pct_sem_acessibilidade
FROM counts

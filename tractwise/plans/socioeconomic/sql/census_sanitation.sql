-- uses: theme_cells
SELECT nivel, cd_area,
       $share(v00111; homes) AS pct_agua_rede_geral,
       $share(v00309; homes) AS pct_esgoto_rede_geral,
       $share(v00397 + v00398; homes) AS pct_lixo_coletado,
       $share($sum(v00113, v00114, v00115, v00116, v00117, v00118); homes) AS pct_agua_inadequada,
       $share($sum(v00311, v00313, v00314, v00315, v00316); homes) AS pct_esgoto_inadequado,
       $share($sum(v00399, v00400, v00401, v00402); homes) AS pct_lixo_inadequado,
       $share(v00238; homes) AS pct_dom_sem_banheiro,
       $share(v00201; homes) AS pct_agua_nao_encanada
FROM theme_cells
LEFT JOIN (SELECT nivel, cd_area, v0003 AS homes FROM theme_cells WHERE tema = 'basico')
  USING (nivel, cd_area)
WHERE tema = 'caracteristicas_domicilio2'

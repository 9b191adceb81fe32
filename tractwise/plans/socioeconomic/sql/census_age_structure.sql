-- uses: theme_cells
SELECT nivel, cd_area,
       $share($sum(v01031, v01032); v01006) AS pct_criancas_0_9,
       $share($sum(v01034, v01035, v01036); v01006) AS pct_jovens_15_29,
       $share($sum(v01037, v01038, v01039); v01006) AS pct_adultos_30_59,
       $share($sum(v01040, v01041); v01006) AS pct_idosos_60_mais,
       $share($sum(v01031, v01032, v01033, v01040, v01041);
              $sum(v01034, v01035, v01036, v01037, v01038, v01039)) AS razao_dependencia
FROM theme_cells WHERE tema = 'demografia'

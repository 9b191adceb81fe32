-- uses: theme_cells
SELECT nivel, cd_area,
       $share(v00002; v00001) AS pct_dom_improvisado,
       $share($sum(v00021, v00022, v00023, v00024, v00025, v00026); v00001) AS pct_dom_superlotado,
       $share(v00017; v00001) AS pct_dom_unipessoal,
       $share(v00047; v00001) AS pct_dom_tipo_casa,
       $share(v00049; v00001) AS pct_dom_tipo_apto,
       $share(v00052; v00001) AS pct_dom_degradado,
       $share(v00011; v00005) AS pct_pop_masculina,
       $share(v00014; v00005) AS pct_pop_feminina
FROM theme_cells WHERE tema = 'caracteristicas_domicilio1'

-- uses: theme_cells
SELECT nivel, cd_area, trunc(v0001)::BIGINT AS total_populacao,
       trunc(v0003)::BIGINT AS total_domicilios_particulares,
       round_even(v0005 * 10, 0) / 10 AS media_moradores_por_domicilio
FROM theme_cells WHERE tema = 'basico'

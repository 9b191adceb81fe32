-- uses: theme_cells
SELECT nivel, cd_area,
       max($share(v00901; v00901 + $sum(v00748, v00749, v00750, v00751, v00752, v00753, v00754,
                                        v00755, v00756, v00757, v00758, v00759, v00760)))
         FILTER (tema = 'alfabetizacao') AS taxa_analfabetismo_15_mais,
       max($share(v01063; v01042)) FILTER (tema = 'parentesco') AS pct_responsavel_feminino,
       max(trunc(v01224)::BIGINT) FILTER (tema = 'obitos') AS total_obitos_domicilios,
       max((trunc(v01228) + trunc(v01239))::BIGINT) FILTER (tema = 'obitos') AS obitos_infantis_0_4
FROM theme_cells WHERE tema IN ('alfabetizacao', 'parentesco', 'obitos') GROUP BY ALL

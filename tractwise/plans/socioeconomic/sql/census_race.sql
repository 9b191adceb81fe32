-- uses: theme_cells
SELECT nivel, cd_area, $share(v01318 + v01320; people) AS pct_preta_parda,
       $share(v01317; people) AS pct_branca, $share(v01321; people) AS pct_indigena
FROM (SELECT *, $sum(v01317, v01318, v01319, v01320, v01321) AS people FROM theme_cells)
WHERE tema = 'cor_ou_raca'

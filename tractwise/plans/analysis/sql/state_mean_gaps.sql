-- uses: cross_domain_values
SELECT cd_mun, indicator, uf, v AS area_value, avg(v) OVER (PARTITION BY uf, indicator) AS state_mean,
       $snap(v - state_mean) AS gap
FROM cross_domain_values
WHERE indicator IN ('pct_escola_internet', 'pct_escola_biblioteca', 'pct_escola_lab_info',
                    'pct_escola_esgoto', 'taxa_analfabetismo_15_mais')

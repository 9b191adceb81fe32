-- uses: area_profiles
WITH exact AS (
  SELECT nivel, cd_area, total_populacao, COLUMNS('^pct_')::DECIMAL(30, 1) FROM area_profiles
), rules AS (
  SELECT nivel, cd_area,
         pct_criancas_0_9 + pct_idosos_60_mais > 100 AS age,
         pct_agua_rede_geral + pct_agua_inadequada > 100 AS water,
         pct_esgoto_rede_geral + pct_esgoto_inadequado > 100 AS sewage,
         pct_lixo_coletado + pct_lixo_inadequado > 100 AS waste,
         pct_pop_masculina + pct_pop_feminina NOT BETWEEN 99.9 AND 100.1 AS sex,
         total_populacao <= 0 AS population,
         list_bool_or([p NOT BETWEEN 0 AND 100 FOR p IN shares]) AS share
  FROM (SELECT *, [*COLUMNS('^pct_')] AS shares FROM exact)
)
SELECT nivel, rule_name, count(broken) AS checked, count(*) FILTER (broken) AS violations,
       min(cd_area) FILTER (broken) AS first_area
FROM rules
UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (age, water, sewage, waste, sex, population, share))
GROUP BY ALL

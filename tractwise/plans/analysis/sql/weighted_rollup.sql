-- uses: indicator_values
WITH counted AS (
  SELECT nivel, uf AS state, indicator, if(people > 0, v, NULL) AS rate,
         if(rate IS NULL, NULL, people) AS weight
  FROM indicator_values WHERE main_rate AND nivel IN ('municipio', 'setor')
)
SELECT nivel, coalesce(state, 'ALL') AS uf, indicator, count(rate) AS areas,
       coalesce(sum(weight), 0)::BIGINT AS population, avg(rate) AS simple_mean,
       sum(rate * weight) / sum(weight) AS weighted_mean
FROM counted GROUP BY nivel, indicator, ROLLUP (state)

-- uses: indicator_values
WITH centred AS (
  SELECT *, v - avg(v) OVER (PARTITION BY nivel, indicator) AS d FROM indicator_values WHERE main
)
SELECT nivel, indicator, count(v) AS n, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value,
       avg(v) AS mean, stddev_samp(v) AS stddev,
       if(min(v) < max(v), $snap(avg(d ** 3) / avg(d ** 2) ** 1.5), NULL) AS skewness,
       if(min(v) < max(v), $snap(avg(d ** 4) / avg(d ** 2) ** 2 - 3), NULL) AS kurtosis
FROM centred GROUP BY nivel, indicator

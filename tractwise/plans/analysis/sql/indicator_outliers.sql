-- uses: indicator_profile
SELECT nivel, cd_area, indicator, v AS area_value, (v - mean) / nullif(stddev, 0) AS z_score,
       v < q1 - 1.5 * (q3 - q1) - 1e-9 OR v > q3 + 1.5 * (q3 - q1) + 1e-9 AS by_iqr,
       abs(z_score) > 3 + 1e-9 AS by_z
FROM indicator_values JOIN indicator_profile USING (nivel, indicator)
WHERE main_rate AND min_value < max_value AND (by_iqr OR by_z)

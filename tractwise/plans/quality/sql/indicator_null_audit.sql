-- uses: indicator_values
SELECT nivel, indicator, count(*) AS areas, count(*) - count(v) AS null_areas,
       count(*) FILTER (v IS NULL AND people > 0) AS null_populated,
       if(null_areas > 0, 'warning', 'ok') AS severity
FROM indicator_values GROUP BY nivel, indicator

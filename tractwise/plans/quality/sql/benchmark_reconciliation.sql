-- uses: indicator_values
WITH towns AS (
  SELECT * FROM area_profiles WHERE nivel = 'municipio'
), capitals(cd_area, low, high) AS (
  VALUES ('2304400', 2.4, 2.8), ('2507507', 0.7, 0.9), ('2599999', 0.5, 0.9), ('2611606', 1.4, 1.8),
         ('2927408', 2.5, 3)
), states(uf, expected) AS (
  VALUES ('MA', 217), ('PI', 224), ('CE', 184), ('RN', 167), ('PB', 223), ('PE', 185), ('AL', 102),
         ('SE', 75), ('BA', 417)
)
SELECT 'percent' AS check_name, indicator AS subject,
       count(*) FILTER (v NOT BETWEEN 0 AND 100) AS observed, min(v) AS min_value, max(v) AS max_value,
       CASE WHEN observed > 0 THEN 'error' WHEN count(v) = 0 THEN 'warning' ELSE 'ok' END AS severity
FROM indicator_values WHERE nivel = 'municipio' AND main_rate GROUP BY indicator
UNION ALL
SELECT 'rows', 'ALL', count(*), NULL, NULL, if(count(*) < 1794, 'error', 'ok') FROM towns
UNION ALL
SELECT 'population', 'ALL', coalesce(sum(total_populacao), 0)::BIGINT AS people, NULL, NULL,
       if(people BETWEEN 53000000 AND 60000000, 'ok', 'error')
FROM towns
UNION ALL
SELECT 'capital', cd_area, total_populacao, NULL, NULL,
       CASE total_populacao BETWEEN low * 1000000 AND high * 1000000
            WHEN true THEN 'ok' WHEN false THEN 'error' ELSE 'warning' END
FROM capitals LEFT JOIN towns USING (cd_area)
UNION ALL
SELECT 'state', uf, count(cd_area) AS found, NULL, NULL,
       CASE WHEN found = 0 THEN 'error' WHEN found < 0.95 * expected THEN 'warning' ELSE 'ok' END
FROM states LEFT JOIN towns USING (uf) GROUP BY uf, expected

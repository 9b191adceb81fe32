-- uses: expected_census_tables
WITH codes AS (
  SELECT nivel, tema, count(cd_area) AS row_count, list_distinct(list(cd_area)) AS areas
  FROM expected_census_tables
  LEFT JOIN (SELECT * FROM census_themes WHERE regexp_matches(cd_area, '^2[1-9]')) USING (nivel, tema)
  WHERE tema != 'caracteristicas_domicilio3' GROUP BY ALL
), compared AS (
  SELECT t.*, [c FOR c IN b.areas IF NOT list_contains(t.areas, c)] AS lacking,
         [c FOR c IN t.areas IF NOT list_contains(b.areas, c)] AS surplus
  FROM codes t JOIN codes b ON b.nivel = t.nivel AND b.tema = 'basico'
)
SELECT nivel, tema, row_count, row_count - len(areas) AS repeated_rows,
       len(lacking) AS only_in_basico, len(surplus) AS only_in_theme,
       coalesce(array_to_string(list_sort(lacking || surplus)[:5], ','), '') AS examples,
       row_count > 0 AND row_count = len(areas) AND len(lacking || surplus) = 0 AS passed
FROM compared

-- uses: expected_census_tables
SELECT nivel, tema, count(cd_area) AS row_count,
       count(*) FILTER (regexp_matches(cd_area, '^2[1-9]')) AS regional_rows,
       count(DISTINCT cd_area[:2]) FILTER (regexp_matches(cd_area, '^2[1-9]')) AS states,
       if(regional_rows > 0, 'ok', 'warning') AS status
FROM expected_census_tables LEFT JOIN census_themes USING (nivel, tema) GROUP BY nivel, tema

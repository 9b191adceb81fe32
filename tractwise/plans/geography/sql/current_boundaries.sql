-- uses: checked_boundaries
SELECT * FROM checked_boundaries
WHERE row_no IN (SELECT max(row_no) FROM boundaries GROUP BY nivel, cd_area)

-- uses: school_tract_assignment school_neighbourhood_assignment
SELECT coalesce(sg_uf, 'ALL') AS sg_uf, count(*) AS schools,
       count(*) FILTER (origin = 'known') AS from_known,
       count(*) FILTER (origin = 'cache') AS from_cache,
       count(*) FILTER (origin = 'pending') AS pending, count(*) FILTER (s.located) AS located,
       count(*) FILTER (longitude = -999 OR latitude = -999) AS placeholders,
       count(*) FILTER (co_entidade IN (SELECT co_entidade FROM school_tract_assignment)) AS in_tract,
       count(*) FILTER (co_entidade IN (SELECT co_entidade FROM school_neighbourhood_assignment))
         AS in_neighbourhood,
       count(*) FILTER (s.located) / nullif(count(*), 0) * 100 AS pct_located
FROM geocode_schools s GROUP BY ROLLUP (s.sg_uf)

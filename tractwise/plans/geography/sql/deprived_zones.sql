-- uses: tract_neighbours socioeconomic_by_tract
WITH RECURSIVE deprived AS (
  SELECT cd_area AS cd_setor, total_populacao FROM socioeconomic_by_tract
  WHERE taxa_analfabetismo_15_mais > 15 AND pct_esgoto_rede_geral < 30
    AND cd_area IN (SELECT cd_setor FROM tract_neighbours)
), reached(cd_setor, origin) AS (
  SELECT cd_setor, cd_setor FROM deprived
  UNION
  SELECT neighbour, origin FROM reached JOIN tract_neighbours USING (cd_setor)
  WHERE neighbour > origin AND neighbour IN (SELECT cd_setor FROM deprived)
)
SELECT cd_setor, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_tracts,
       (sum(coalesce(total_populacao, 0)) OVER (PARTITION BY zone_id))::BIGINT AS zone_population
FROM deprived JOIN (SELECT cd_setor, min(origin) AS zone_id FROM reached GROUP BY ALL) USING (cd_setor)

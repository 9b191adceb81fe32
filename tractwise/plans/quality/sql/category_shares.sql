-- uses: current_boundaries
WITH cells AS (
  SELECT column_name, cell FROM school_census
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    sg_uf, tp_dependencia, tp_localizacao, tp_situacao_funcionamento))
  UNION ALL
  SELECT column_name, cell FROM current_boundaries
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (cd_tipo, situacao)) WHERE nivel = 'setor'
)
SELECT column_name, coalesce(cell, '(null)') AS category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) * 100 AS pct
FROM cells GROUP BY column_name, category

WITH cleaned AS (
  SELECT id_escola, ano, id_municipio, lower($trim(rede)) AS rede,
         lower($trim(localizacao)) AS localizacao,
         lower($trim(icg_nivel_complexidade_gestao_escola)) AS icg,
         nullif($finite(COLUMNS('^(atu|had)_')), 0),
         $finite(COLUMNS('^(dsu|afd|tdi|taxa|tnr|ied)_'))
  FROM yearly_indicators WHERE id_escola IS NOT NULL AND ano IS NOT NULL
  QUALIFY row_no = max(row_no) OVER (PARTITION BY id_escola, ano)
), runs AS (
  SELECT *, list_count([*COLUMNS('^(atu|had|dsu|afd|tdi|taxa|tnr|ied)_')]) AS filled,
         row_number() OVER (PARTITION BY id_escola ORDER BY ano)
           - row_number() OVER (PARTITION BY id_escola, id_municipio, rede, localizacao, icg
                                ORDER BY ano) AS run
  FROM cleaned
)
SELECT id_escola, min(ano) AS valid_from,
       lead(min(ano)) OVER (PARTITION BY id_escola ORDER BY min(ano)) - 1 AS valid_to, id_municipio,
       (SELECT min(nome) FROM directories WHERE tipo = 'municipio' AND codigo = id_municipio)
         AS nome_municipio,
       rede, localizacao, icg, count(*) AS facts, sum(filled)::BIGINT AS filled_measures,
       avg(taxa_aprovacao_ef_anos_iniciais) AS mean_aprovacao
FROM runs GROUP BY id_escola, id_municipio, rede, localizacao, icg, run

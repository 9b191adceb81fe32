WITH entries AS (
  SELECT DISTINCT tipo, codigo, nome,
         if(tipo = 'escola', $finite(longitude), NULL) AS longitude,
         if(tipo = 'escola', $finite(latitude), NULL) AS latitude
  FROM directories
), cleaned AS (
  SELECT row_no, ano, id_municipio AS code, id_escola,
         nullif($finite(COLUMNS('^(atu|had)_')), 0),
         $finite(COLUMNS('^(dsu|afd|tdi|taxa|tnr|ied)_'))
  FROM yearly_indicators WHERE id_municipio LIKE '2%'
)
SELECT row_no, ano, $whole(code) AS id_municipio, id_escola, m.nome AS nome_municipio,
       s.nome AS nome_escola, s.longitude, s.latitude, atu_ei AS ei_alunos_por_turma,
       had_ef_anos_iniciais AS efi_horas_aula_diarias,
       taxa_abandono_ef_anos_finais AS eff_taxa_abandono, dsu_em AS em_docentes_superior,
       list_count([*COLUMNS('^(atu|had|dsu|afd|tdi|taxa|tnr|ied)_')])::INT AS filled_measures
FROM cleaned
LEFT JOIN entries m ON m.tipo = 'municipio' AND m.codigo = code
LEFT JOIN entries s ON s.tipo = 'escola' AND s.codigo = id_escola

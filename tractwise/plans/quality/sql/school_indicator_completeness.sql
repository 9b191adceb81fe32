-- uses: school_indicator_records
SELECT etapa, measure_name, count(*) AS schools, count(v) AS filled,
       count(v) / count(*) * 100 AS pct_filled, min(v) AS min_value, max(v) AS max_value
FROM school_indicator_records
UNPIVOT INCLUDE NULLS (v FOR measure_name IN (
  alunos_por_turma, horas_aula_diarias, docentes_superior, tdi, taxa_aprovacao, taxa_reprovacao,
  taxa_abandono, tnr, afd, ied, ideb))
GROUP BY ALL

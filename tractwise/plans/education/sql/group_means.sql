-- uses: school_groups school_indicator_records school_results
-- Means are taken in whole billionths, and rounded half-even by integer division.
WITH measures AS (
  SELECT co_entidade, measure || ' ' || etapa AS measure, v
  FROM school_indicator_records UNPIVOT (v FOR measure IN (
    ideb, afd, tdi, taxa_aprovacao, taxa_abandono, horas_aula_diarias, alunos_por_turma,
    docentes_superior))
  UNION ALL
  SELECT co_entidade, 'inse', inse_valor FROM school_results WHERE inse_valor IS NOT NULL
), sums AS (
  SELECT nivel, cd_area, measure, sum(round(v * 1e9)::HUGEINT) AS total, count(*) * 10000000 AS unit
  FROM school_groups JOIN measures USING (co_entidade) GROUP BY ALL
), rounded AS (
  SELECT *, abs(total) // unit AS down, 2 * (abs(total) % unit) AS rest,
         sign(total) * (down + (rest > unit OR rest = unit AND down % 2 = 1)::INT) / 100 AS mean
  FROM sums
), means AS (
  SELECT nivel, cd_area, map_from_entries(list((measure, mean))) AS m FROM rounded GROUP BY ALL
)
SELECT nivel, cd_area,
       m['ideb efi'] AS media_ideb_anos_iniciais, m['ideb eff'] AS media_ideb_anos_finais,
       m['ideb em'] AS media_ideb_ensino_medio,
       m['afd efi'] AS media_afd_anos_iniciais, m['afd eff'] AS media_afd_anos_finais,
       m['afd em'] AS media_afd_ensino_medio,
       m['tdi efi'] AS media_tdi_anos_iniciais, m['tdi eff'] AS media_tdi_anos_finais,
       m['tdi em'] AS media_tdi_ensino_medio,
       m['inse'] AS media_inse,
       m['taxa_aprovacao efi'] AS media_taxa_aprovacao_ai,
       m['taxa_aprovacao eff'] AS media_taxa_aprovacao_af,
       m['taxa_aprovacao em'] AS media_taxa_aprovacao_em,
       m['taxa_abandono efi'] AS media_taxa_abandono_ai,
       m['taxa_abandono eff'] AS media_taxa_abandono_af,
       m['taxa_abandono em'] AS media_taxa_abandono_em,
       m['horas_aula_diarias efi'] AS media_horas_aula_ai,
       m['horas_aula_diarias eff'] AS media_horas_aula_af,
       m['horas_aula_diarias em'] AS media_horas_aula_em,
       m['alunos_por_turma efi'] AS media_alunos_turma_ai,
       m['alunos_por_turma eff'] AS media_alunos_turma_af,
       m['alunos_por_turma em'] AS media_alunos_turma_em,
       m['docentes_superior ei'] AS media_docentes_superior_ei,
       m['docentes_superior efi'] AS media_docentes_superior_ai,
       m['docentes_superior eff'] AS media_docentes_superior_af,
       m['docentes_superior em'] AS media_docentes_superior_em
FROM (SELECT DISTINCT nivel, cd_area FROM school_groups) LEFT JOIN means USING (nivel, cd_area)

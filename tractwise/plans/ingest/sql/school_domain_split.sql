WITH domains(domain_name, pattern, column_count) AS (
  VALUES ('identificacao', '^(co|no|sg|tp|ds|nu)_', 14),
         ('infraestrutura', '^in_(agua|energia|esgoto|lixo|bibl|lab|quadra|coz|pisc|refe|patio)', 18),
         ('acessibilidade', '^in_acessibilidade_', 12),
         ('tecnologia', '^in_(internet|equip|.*_aluno$)', 13),
         ('profissionais', '^qt_prof_', 14), ('matriculas', '^qt_mat_', 17),
         ('docentes', '^qt_doc_', 10), ('salas', '^qt_salas_', 7), ('transporte', '^qt_transp_', 7)
), regional AS (
  SELECT * FROM school_census WHERE upper(no_regiao) = 'NORDESTE'
), filled AS (
  SELECT header FROM regional UNPIVOT (cell FOR header IN (COLUMNS(*)))
)
SELECT domain_name, (SELECT count(*) FROM regional) AS row_count, column_count,
       (SELECT count(*) FROM filled
        WHERE regexp_matches(header, pattern)
           OR header IN ('no_entidade', 'co_entidade', 'sg_uf', 'no_municipio')) AS filled_cells
FROM domains

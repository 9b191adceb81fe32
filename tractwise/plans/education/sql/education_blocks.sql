-- uses: group_metrics
SELECT nivel, cd_area,
       replace(list_reduce(string_split(metric, '_'), lambda a, b: a || upper(b[1]) || b[2:]),
               'IdebAnosFinais', 'IdebAnosFinals') AS field_name,
       if(nivel = 'setor' OR regexp_matches(metric, '^(total|pct|media_ideb|media_inse)'),
          v, printf('%.1f', v)::DOUBLE) AS field_value
FROM group_metrics UNPIVOT (v FOR metric IN (COLUMNS('^(total|pct|media)_')))
WHERE nivel != 'rede' AND metric != 'media_docentes_superior_ei'

WITH firsts AS (
  SELECT * FROM indicator_sheets
  WHERE co_entidade != '--' AND $regional(sg_uf)
    AND (starts_with(fonte, 'ideb_') OR no_dependencia IN ('Federal', 'Estadual', 'Municipal'))
  QUALIFY row_no = min(row_no) OVER (PARTITION BY fonte, co_entidade)
), cells AS (
  SELECT co_entidade, fonte, header, $number(cell) AS v
  FROM firsts UNPIVOT (cell FOR header IN (COLUMNS('_cat_|vl_observado')))
), stages(etapa, stem, ideb_sheet) AS (
  VALUES ('ei', 'ed_inf', NULL), ('efi', 'fun_ai', 'ideb_ai'), ('eff', 'fun_af', 'ideb_af'),
         ('em', 'med', 'ideb_em')
), schools AS (
  SELECT d.co_entidade, unnest(['ei', 'efi', 'eff', 'em']) AS etapa, $whole(d.nu_ano_censo) AS ano,
         nullif(d.co_municipio, '--') AS co_municipio, nullif(d.no_categoria, '--') AS localizacao,
         nullif(d.no_dependencia, '--') AS rede, nullif(i.complex, '--') AS icg
  FROM firsts d LEFT JOIN firsts i ON i.fonte = 'icg' AND i.co_entidade = d.co_entidade
  WHERE d.fonte = 'dsu'
)
SELECT schools.*,
       max(v) FILTER (fonte = 'atu' AND header = stem || '_cat_0') AS alunos_por_turma,
       max(v) FILTER (fonte = 'had' AND header = stem || '_cat_0') AS horas_aula_diarias,
       max(v) FILTER (fonte = 'dsu' AND header = stem || '_cat_0') AS docentes_superior,
       max(v) FILTER (fonte = 'tdi' AND header = stem || '_cat_0' AND etapa != 'ei') AS tdi,
       max(v) FILTER (fonte = 'tx_rend' AND header = 'c1_cat_' || stem) AS taxa_aprovacao,
       max(v) FILTER (fonte = 'tx_rend' AND header = 'c2_cat_' || stem) AS taxa_reprovacao,
       max(v) FILTER (fonte = 'tx_rend' AND header = 'c3_cat_' || stem) AS taxa_abandono,
       max(v) FILTER (fonte = 'tnr' AND header = 'c4_cat_' || stem) AS tnr,
       sum(v::DECIMAL(24, 9)) FILTER (fonte = 'afd' AND header IN (stem || '_cat_1', stem || '_cat_2'))
         ::DOUBLE AS afd,
       sum(v::DECIMAL(24, 9)) FILTER (fonte = 'ied' AND header IN (stem || '_cat_1', stem || '_cat_2')
                                      AND etapa != 'ei')::DOUBLE AS ied,
       max(v) FILTER (fonte = ideb_sheet AND header = 'vl_observado_2023') AS ideb
FROM schools JOIN stages USING (etapa) LEFT JOIN cells USING (co_entidade)
GROUP BY ALL

-- uses: indicator_values
SELECT nivel, cd_area,
       CASE WHEN indicator ~ 'total_populacao|media_.*' THEN 'populacao.'
            WHEN indicator ~ 'pct_(criancas|jovens|adultos|idosos).*|razao.*' THEN 'estruturaEtaria.'
            WHEN indicator ~ 'pct_(preta_parda|branca|indigena)' THEN 'raca.'
            WHEN indicator ~ 'pct_(agua|esgoto|lixo|dom_sem_banheiro).*' THEN 'saneamento.'
            WHEN indicator ~ 'pct_pop_.*' THEN 'genero.'
            WHEN indicator ~ 'pct_dom_.*' THEN 'habitacao.'
            WHEN indicator ~ 'taxa_.*' THEN 'educacaoPopulacao.'
            WHEN indicator ~ 'pct_responsavel_.*' THEN 'familia.'
            ELSE 'mortalidade.' END
       || list_reduce(
            string_split(regexp_replace(replace(indicator, '_populacao', ''), '(\d)_(\d)', '\1a\2'), '_'),
            lambda a, b: a || upper(b[1]) || b[2:]) AS field_path,
       v AS field_value
FROM indicator_values
UNION ALL
SELECT nivel, cd_area, 'populacao.totalDomicilios' || if(nivel = 'municipio', '', 'Particulares'), NULL
FROM area_profiles WHERE nivel IN ('municipio', 'bairro', 'setor')

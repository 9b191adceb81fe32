-- uses: counted_school_years
SELECT id_municipio, ano, count(*) AS schools,
       count(*) FILTER (EXISTS (
         SELECT 1 FROM yearly_indicators e
         WHERE e.id_escola = r.id_escola AND e.row_no < r.row_no AND e.ano >= r.ano
       )) AS late_schools,
       avg($finite(tdi_ef_anos_iniciais)) AS mean_tdi
FROM counted_school_years r GROUP BY id_municipio, ano

-- uses: latest_yearly_rows
SELECT id_municipio, count(*) AS schools, max(ano) AS newest_year,
       avg($finite(taxa_aprovacao_ef_anos_iniciais)) AS mean_aprovacao
FROM latest_yearly_rows WHERE id_municipio IS NOT NULL GROUP BY id_municipio

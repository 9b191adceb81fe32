-- uses: counted_school_years
WITH years AS (
  SELECT id_municipio, ano, count(*) AS schools,
         avg($finite(taxa_aprovacao_ef_anos_iniciais)) AS mean_aprovacao,
         avg($finite(taxa_abandono_ef_anos_iniciais)) AS mean_abandono,
         avg(nullif($finite(atu_ef_anos_iniciais), 0)) AS mean_alunos_turma
  FROM counted_school_years GROUP BY ALL
)
SELECT y.*, $snap(y.mean_aprovacao - p.mean_aprovacao) AS aprovacao_change
FROM years y LEFT JOIN years p ON p.id_municipio = y.id_municipio AND p.ano = y.ano - 1

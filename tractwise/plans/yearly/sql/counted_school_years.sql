SELECT * FROM yearly_indicators WHERE id_escola IS NOT NULL AND ano IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY id_escola, ano) AND id_municipio IS NOT NULL

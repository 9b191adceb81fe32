SELECT * FROM (
  SELECT * REPLACE (repeat('0', 8 - length(cep)) || cep AS cep) FROM postal_codes
)
QUALIFY row_no = min(row_no) OVER (PARTITION BY cep)

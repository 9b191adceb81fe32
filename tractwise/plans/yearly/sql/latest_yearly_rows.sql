SELECT *, count(*) OVER (PARTITION BY id_escola) AS records
FROM yearly_indicators WHERE id_escola IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_escola ORDER BY ano DESC NULLS FIRST, row_no DESC) = 1

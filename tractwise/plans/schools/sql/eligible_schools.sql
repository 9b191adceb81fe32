SELECT * FROM school_census
WHERE $regional(sg_uf)
  AND $number(tp_dependencia) IN (1, 2, 3)
  AND $number(tp_situacao_funcionamento) = 1

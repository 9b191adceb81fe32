-- uses: school_tract_assignment school_neighbourhood_assignment
SELECT co_entidade, 'setor' AS nivel, cd_setor AS cd_area FROM school_tract_assignment
UNION ALL
SELECT co_entidade, 'bairro', cd_bairro FROM school_neighbourhood_assignment

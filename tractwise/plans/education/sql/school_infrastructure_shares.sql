-- uses: group_shares
SELECT split_part(cd_area, ' ', 1) AS sg_uf, split_part(cd_area, ' ', 2)::BIGINT AS dependencia,
       split_part(cd_area, ' ', 3)::BIGINT AS zona, * EXCLUDE (nivel, cd_area)
FROM group_shares WHERE nivel = 'rede'

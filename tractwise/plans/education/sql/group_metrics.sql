-- uses: group_shares group_means
SELECT * FROM group_shares JOIN group_means USING (nivel, cd_area)

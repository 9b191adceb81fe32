-- uses: school_memberships
SELECT co_entidade, nivel, count(*) AS areas, min(cd_area) AS first_area, max(cd_area) AS last_area
FROM school_memberships GROUP BY co_entidade, nivel HAVING areas > 1

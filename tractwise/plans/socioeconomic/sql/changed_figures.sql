-- uses: indicator_values
-- The table previous_values holds indicator_values as they were before the themes were corrected.
SELECT nivel, cd_area, n.uf, indicator, o.v AS old_value, n.v AS new_value,
       CASE WHEN o.v IS NULL THEN 'gained' WHEN n.v IS NULL THEN 'lost' ELSE 'revised' END AS change
FROM indicator_values n LEFT JOIN previous_values o USING (nivel, cd_area, indicator)
WHERE o.v IS DISTINCT FROM n.v

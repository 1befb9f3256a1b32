-- uses: newest_fetches
WITH marked AS (
    SELECT *, true AS was_in, file_name NOT IN (SELECT file_name FROM current_fetches) AS is_in
    FROM observations
    UNION ALL BY NAME
    SELECT *, false AS was_in, true AS is_in FROM newest_fetches
)
SELECT collection, region_nr AS region, obs_time,
       CASE WHEN NOT bool_or(was_in) THEN 'insert' WHEN NOT bool_or(is_in) THEN 'delete'
            ELSE 'update' END AS change,
       avg(vhi_mean) FILTER (was_in) AS old_vhi, avg(vhi_mean) FILTER (is_in) AS vhi
FROM marked
WHERE collection IN ('forest', 'vegetation')
  AND (availability_percentage > 40 OR isnan(availability_percentage))
GROUP BY collection, region_nr, obs_time
HAVING bool_or(was_in <> is_in)

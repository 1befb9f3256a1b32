-- uses: usable
SELECT collection, region, obs_time, if(bool_or(is_first_load), 'update', 'insert') AS change,
       avg(vhi_mean) FILTER (is_first_load) AS old_vhi, avg(vhi_mean) AS vhi
FROM (SELECT *, published_at < TIMESTAMP '2024-07-01' AS is_first_load FROM usable)
GROUP BY collection, region, obs_time
HAVING NOT bool_and(is_first_load)

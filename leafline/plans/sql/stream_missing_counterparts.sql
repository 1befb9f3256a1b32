SELECT region_nr AS region, obs_time,
       min(published_at) FILTER (collection = 'forest') AS forest_at,
       min(published_at) FILTER (collection = 'vegetation') AS vegetation_at,
       CASE WHEN forest_at IS NULL THEN 'forest_missing'
            WHEN vegetation_at IS NULL THEN 'vegetation_missing'
            WHEN forest_at > vegetation_at + INTERVAL 24 HOURS THEN 'forest_late'
            WHEN vegetation_at > forest_at + INTERVAL 24 HOURS THEN 'vegetation_late' END AS status
FROM observations
WHERE collection IN ('forest', 'vegetation') AND region_nr IS NOT NULL AND obs_time IS NOT NULL
GROUP BY region_nr, obs_time
HAVING status IS NOT NULL

-- uses: downloads
WITH mirror AS (
    SELECT file_path FROM stored_files UNION SELECT target_path FROM downloads WHERE state = 'done'
), listed AS (
    SELECT file_path FROM stored_files UNION SELECT target_path FROM manifest
), tested AS (
    SELECT *,
           CASE WHEN collection IS NULL OR collection NOT IN ('forest', 'vegetation') THEN 'unrouted'
                WHEN collection || '/' || file_name NOT IN (FROM listed) THEN 'not_listed'
                WHEN collection || '/' || file_name NOT IN (FROM mirror) THEN 'not_fetched'
                WHEN NOT ends_with(file_name, '.parquet') THEN 'not_read'
                WHEN coalesce(availability_percentage, 0) <= 40 THEN 'low_availability'
                WHEN collection = 'vegetation' THEN 'export_only'
                WHEN region_nr IS NULL OR region_nr NOT IN (SELECT region_nr FROM region_tiles)
                    THEN 'no_tile'
                WHEN obs_time IS NULL OR year(obs_time) > 2024 THEN 'out_of_period' END AS failed
    FROM observations
), fates AS (
    SELECT *,
           CASE WHEN failed IS NOT NULL THEN failed
                WHEN vhi_mean IS NULL OR isnan(vhi_mean) THEN 'no_value'
                WHEN isnan(sum(vhi_mean) OVER (PARTITION BY failed, region_nr, obs_time))
                    THEN 'spoiled'
                WHEN year(obs_time) < 2024 THEN 'history' ELSE 'report_year' END AS fate
    FROM tested
)
SELECT collection, region_nr AS region, fate, count(*) AS n_rows,
       count(DISTINCT file_name) AS n_files
FROM fates
GROUP BY ALL

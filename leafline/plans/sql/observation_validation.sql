WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS n_rows,
           row_number() OVER (
               PARTITION BY file_name, collection, region_nr, obs_time, vhi_mean,
                            availability_percentage, published_at) AS copy_no
    FROM observations
), failures AS (
    SELECT file_name, n_rows, unnest([
        if(collection IN ('forest', 'vegetation'), NULL, 'unrouted'),
        if(region_nr IS NULL, 'no_region', NULL),
        if(region_nr IS NOT NULL AND tile_row IS NULL, 'unknown_region', NULL),
        if(obs_time IS NULL, 'no_time', NULL),
        if(obs_time > published_at, 'future_time', NULL),
        CASE WHEN vhi_mean IS NULL OR isnan(vhi_mean) THEN 'missing_vhi'
             WHEN vhi_mean NOT BETWEEN 0 AND 100 THEN 'vhi_range' END,
        CASE WHEN availability_percentage IS NULL OR isnan(availability_percentage)
             THEN 'missing_availability'
             WHEN availability_percentage NOT BETWEEN 0 AND 100 THEN 'availability_range' END,
        if(copy_no > 1, 'repeat', NULL)]) AS rule_name
    FROM numbered LEFT JOIN region_tiles USING (region_nr)
)
SELECT file_name, rule_name, count(*) AS n_failed, n_rows
FROM failures
WHERE rule_name IS NOT NULL
GROUP BY ALL

WITH files AS (
    SELECT file_name, min(published_at) AS published_at, count(*) AS n_rows,
           list_sort(list(
               (collection, region_nr, obs_time, vhi_mean, availability_percentage)::VARCHAR
           )) AS content
    FROM observations
    GROUP BY file_name
)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY published_at, file_name) AS original_file,
       n_rows, count(*) OVER (PARTITION BY content) AS n_copies
FROM files
QUALIFY file_name <> original_file

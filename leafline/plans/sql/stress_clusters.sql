-- uses: clustered_cells
SELECT * EXCLUDE (vhi),
       count(*) OVER (PARTITION BY collection, week_start, cluster_region) AS cluster_size
FROM clustered_cells

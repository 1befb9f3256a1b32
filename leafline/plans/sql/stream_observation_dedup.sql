SELECT collection, obs_time::DATE AS date, count(*) AS n_readings,
       count(DISTINCT region_nr) AS n_regions,
       count(*) FILTER (availability_percentage > 40) AS n_usable
FROM (SELECT DISTINCT * EXCLUDE (file_name, published_at) FROM observations)
GROUP BY ALL

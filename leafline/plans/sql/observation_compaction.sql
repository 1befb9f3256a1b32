SELECT collection, year(obs_time)::INT AS year, count(*) AS n_rows,
       count(DISTINCT file_name) AS n_source_files, count(DISTINCT region_nr) AS n_regions,
       min(obs_time)::DATE AS first_date, max(obs_time)::DATE AS last_date,
       sum(vhi_mean) FILTER (NOT isnan(vhi_mean)) AS vhi_sum
FROM observations
GROUP BY ALL

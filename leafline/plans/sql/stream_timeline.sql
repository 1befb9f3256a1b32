-- uses: usable
SELECT collection, region, obs_time, obs_time::DATE AS date, dayofyear(obs_time)::INT AS day_of_year,
       count(*) AS n_rows, avg(vhi_mean) AS vhi, max(published_at) AS updated_at
FROM usable
GROUP BY ALL

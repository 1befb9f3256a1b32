-- uses: usable
SELECT collection, region, obs_time, obs_time::DATE AS date,
       dayofyear(obs_time)::INT AS day_of_year, avg(vhi_mean) AS vhi
FROM usable
GROUP BY collection, region, obs_time

-- uses: usable, downloads
SELECT collection, region, obs_time::DATE AS date, dayofyear(obs_time)::INT AS day_of_year,
       avg(vhi_mean) AS vhi
FROM usable
WHERE ends_with(file_name, '.parquet')
  AND collection || '/' || file_name IN (
      SELECT file_path FROM stored_files
      UNION
      SELECT target_path FROM downloads WHERE state = 'done')
GROUP BY collection, region, obs_time

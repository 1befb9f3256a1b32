SELECT collection, window_start, count(*) AS n_rows,
       count(*) FILTER (availability_percentage > 40) AS n_usable, n_usable / n_rows AS usable_share
FROM (SELECT *, obs_time::DATE - unnest(range(7))::INT AS window_start FROM observations)
WHERE collection IN ('forest', 'vegetation')
  AND published_at BETWEEN obs_time AND obs_time + INTERVAL 72 HOURS
GROUP BY collection, window_start

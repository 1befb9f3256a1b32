SELECT collection, date_trunc('month', obs_time)::DATE AS month_start, count(*) AS n_rows,
       count(*) FILTER (lag_hours < 0) AS n_negative, count(*) FILTER (lag_hours > 72) AS n_late,
       quantile_cont(lag_hours, 0.5) FILTER (lag_hours >= 0) AS median_hours,
       quantile_cont(lag_hours, 0.95) FILTER (lag_hours >= 0) AS p95_hours,
       max(lag_hours) FILTER (lag_hours >= 0) AS max_hours
FROM (SELECT *, (epoch_us(published_at) - epoch_us(obs_time)) / 3.6e9 AS lag_hours FROM observations)
WHERE collection IN ('forest', 'vegetation') AND obs_time IS NOT NULL
GROUP BY ALL

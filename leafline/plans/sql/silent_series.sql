WITH readings AS (
    SELECT *, if(obs_time <= published_at, obs_time::DATE, NULL) AS date,
           (SELECT max(published_at::DATE) FROM observations) AS as_of
    FROM observations
    WHERE collection IN ('forest', 'vegetation') AND region_nr IS NOT NULL
)
SELECT collection, region_nr AS region,
       max(date) FILTER (availability_percentage > 40 AND NOT isnan(vhi_mean)) AS last_value_date,
       max(date) AS last_pass_date, (as_of - last_value_date)::INT AS silent_days,
       if(as_of - last_pass_date <= 30, 'unusable', 'not_delivered') AS cause
FROM readings
GROUP BY collection, region_nr, as_of
HAVING coalesce(silent_days > 30, true)

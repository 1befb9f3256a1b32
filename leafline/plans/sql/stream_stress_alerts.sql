-- uses: usable
WITH readings AS (
    SELECT collection, region, obs_time, round(avg(vhi_mean), 9) AS vhi
    FROM usable
    WHERE region IS NOT NULL AND NOT isnan(vhi_mean) AND obs_time <= published_at
    GROUP BY collection, region, published_at, obs_time
    QUALIFY coalesce(obs_time > max(obs_time) OVER (
        PARTITION BY collection, region ORDER BY published_at, obs_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), closing AS (
    SELECT *, min(if(vhi >= 40, obs_time, NULL))
                  OVER (PARTITION BY collection, region ORDER BY obs_time DESC) AS closed_at
    FROM readings
), opening AS (
    SELECT *, min(if(vhi < 20, obs_time, NULL))
                  OVER (PARTITION BY collection, region, closed_at) AS opened_at
    FROM closing
)
SELECT collection, region, opened_at, closed_at, count(*) AS n_readings, min(vhi) AS min_vhi
FROM opening
WHERE obs_time >= opened_at AND vhi < 40
GROUP BY ALL

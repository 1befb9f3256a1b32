-- uses: weekly
SELECT v.region, lag_weeks, count(*) AS n_pairs, avg(f.vhi) AS forest_mean,
       avg(v.vhi) AS vegetation_mean,
       CASE WHEN count(*) >= 3 AND count(DISTINCT f.vhi) > 1 AND count(DISTINCT v.vhi) > 1
            THEN corr(f.vhi, v.vhi) END AS correlation
FROM (SELECT *, unnest(range(-4, 5))::INT AS lag_weeks FROM weekly WHERE collection = 'vegetation') v
JOIN weekly f
  ON f.collection = 'forest' AND f.region = v.region AND f.week_start = v.week_start + 7 * lag_weeks
GROUP BY ALL

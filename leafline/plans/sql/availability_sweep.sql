WITH passes AS (
    SELECT collection, region_nr AS region, threshold, obs_time,
           count(*) FILTER (availability_percentage > threshold) AS n_kept,
           avg(vhi_mean) FILTER (availability_percentage > threshold) AS vhi
    FROM (SELECT *, unnest(range(0, 100, 10))::INT AS threshold FROM observations)
    WHERE collection IN ('forest', 'vegetation')
    GROUP BY ALL
)
SELECT collection, region, threshold, sum(n_kept)::BIGINT AS n_rows,
       count(*) FILTER (n_kept > 0) AS n_timeline_rows, avg(vhi) FILTER (NOT isnan(vhi)) AS mean_vhi
FROM passes
GROUP BY ALL

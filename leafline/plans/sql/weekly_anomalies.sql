-- uses: weekly
WITH history AS (
    SELECT collection, region, week(date) AS week_of_year, round(vhi, 9) AS past
    FROM valid_values
    WHERE year(date) < 2024
)
SELECT collection, region, week_start, vhi, count(past) AS n_history, avg(past) AS history_mean,
       CASE WHEN count(DISTINCT past) > 1 THEN (vhi - avg(past)) / stddev_samp(past) END AS z_score,
       100 * (count(*) FILTER (past < vhi) + count(*) FILTER (past = vhi) / 2)
           / nullif(count(past), 0) AS percentile_rank
FROM (SELECT *, week(week_start) AS week_of_year FROM weekly WHERE year(week_start) = 2024)
LEFT JOIN history USING (collection, region, week_of_year)
GROUP BY collection, region, week_start, vhi

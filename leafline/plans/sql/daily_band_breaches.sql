-- uses: valid_values
WITH history AS (
    SELECT collection, region, day_of_year, count(*) AS n_history, min(vhi) AS low, max(vhi) AS high,
           quantile_cont(vhi, 0.1) AS p10, quantile_cont(vhi, 0.9) AS p90
    FROM valid_values
    WHERE year(date) < 2024
    GROUP BY ALL
)
SELECT collection, region, obs_time, vhi, n_history, p10, p90,
       if(vhi < p10, 'below', 'above') AS side, vhi < low - 1e-9 OR vhi > high + 1e-9 AS is_record
FROM valid_values JOIN history USING (collection, region, day_of_year)
WHERE year(date) = 2024 AND (vhi < p10 - 1e-9 OR vhi > p90 + 1e-9)

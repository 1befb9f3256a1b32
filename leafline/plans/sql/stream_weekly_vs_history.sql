-- uses: valid_values
WITH weeks AS (
    SELECT collection, region, date_trunc('week', date)::DATE AS week_start, week(date) AS week_no,
           round(avg(vhi), 9) AS vhi
    FROM valid_values
    WHERE year(date) = 2024
    GROUP BY ALL
), history AS (
    SELECT collection, region, week(date) AS week_no,
           quantile_cont(vhi, 0.1) AS p10, quantile_cont(vhi, 0.9) AS p90
    FROM valid_values
    WHERE year(date) < 2024
    GROUP BY ALL
)
SELECT * EXCLUDE (week_no),
       CASE WHEN p10 IS NULL THEN NULL WHEN vhi < p10 - 1e-6 THEN 'below'
            WHEN vhi > p90 + 1e-6 THEN 'above' ELSE 'within' END AS side
FROM weeks LEFT JOIN history USING (collection, region, week_no)

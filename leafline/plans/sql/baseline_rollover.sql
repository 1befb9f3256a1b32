-- uses: valid_values
SELECT collection, region, day_of_year,
       count(*) FILTER (year(date) < 2024) AS old_n,
       quantile_cont(vhi, 0.1) FILTER (year(date) < 2024) AS old_p10,
       quantile_cont(vhi, 0.9) FILTER (year(date) < 2024) AS old_p90,
       count(*) AS n_values, quantile_cont(vhi, 0.1) AS p10, quantile_cont(vhi, 0.9) AS p90
FROM valid_values
WHERE year(date) < 2025
GROUP BY collection, region, day_of_year
HAVING max(year(date)) = 2024

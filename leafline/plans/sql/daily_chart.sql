-- uses: numbered_weeks, tiles
WITH history AS (
    SELECT collection, region, day_of_year,
           quantile_cont(vhi, 0.1) AS p10, quantile_cont(vhi, 0.9) AS p90
    FROM numbered_weeks
    WHERE year < 2024
    GROUP BY ALL
)
SELECT region, date, day_of_year, vhi, p10, p90, label, tile_row, tile_col
FROM timeline JOIN tiles USING (region) LEFT JOIN history USING (collection, region, day_of_year)
WHERE collection = 'forest' AND year(date) = 2024

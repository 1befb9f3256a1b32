-- uses: weekly
WITH distances AS (
    SELECT a.collection, a.region, year(b.week_start)::INT AS year, count(*)::INT AS n_weeks,
           round(sqrt(avg(pow(a.vhi - b.vhi, 2))), 6) AS distance
    FROM weekly a
    JOIN weekly b ON b.collection = a.collection AND b.region = a.region
                 AND week(b.week_start) = week(a.week_start)
    WHERE year(a.week_start) = 2024 AND year(b.week_start) < 2024
      AND week(a.week_start) BETWEEN 20 AND 30
    GROUP BY ALL
)
SELECT collection, region,
       (row_number() OVER (PARTITION BY collection, region ORDER BY distance, year DESC))::INT
           AS analog_rank,
       year, n_weeks, distance
FROM distances
WHERE n_weeks >= 6
QUALIFY analog_rank <= 3

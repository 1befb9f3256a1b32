-- uses: timeline
SELECT collection, region, year(date)::INT AS year, week(date)::INT AS week_of_year, day_of_year,
       CASE WHEN NOT isnan(vhi) THEN vhi END AS vhi
FROM timeline
WHERE date IS NOT NULL

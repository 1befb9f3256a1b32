-- uses: timeline
SELECT collection,
       rank() OVER (PARTITION BY collection ORDER BY region NULLS LAST, date NULLS LAST) AS first_line,
       region, date, day_of_year, vhi
FROM timeline

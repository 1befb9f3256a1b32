-- uses: valid_values
SELECT collection, region, date_trunc('week', date)::DATE AS week_start, round(avg(vhi), 9) AS vhi
FROM valid_values
GROUP BY ALL

-- uses: valid_values
SELECT collection, region, date, round(avg(vhi), 9) AS vhi FROM valid_values GROUP BY ALL

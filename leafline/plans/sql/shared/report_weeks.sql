-- uses: numbered_weeks
SELECT collection, region, week_of_year,
       avg(vhi) FILTER (year = 2024) AS vhi,
       quantile_cont(vhi, 0.1) FILTER (year < 2024) AS p10,
       quantile_cont(vhi, 0.2) FILTER (year < 2024) AS p20,
       quantile_cont(vhi, 0.3) FILTER (year < 2024) AS p30,
       quantile_cont(vhi, 0.4) FILTER (year < 2024) AS p40,
       quantile_cont(vhi, 0.6) FILTER (year < 2024) AS p60,
       quantile_cont(vhi, 0.7) FILTER (year < 2024) AS p70,
       quantile_cont(vhi, 0.8) FILTER (year < 2024) AS p80,
       quantile_cont(vhi, 0.9) FILTER (year < 2024) AS p90
FROM numbered_weeks
GROUP BY collection, region, week_of_year
HAVING bool_or(year = 2024)

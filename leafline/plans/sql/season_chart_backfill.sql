-- uses: numbered_weeks
WITH weeks AS (
    SELECT collection, region, year, week_of_year, avg(vhi) AS vhi
    FROM numbered_weeks
    WHERE region IS NOT NULL AND week_of_year BETWEEN 20 AND 30
    GROUP BY ALL
)
SELECT w.*, count(h.vhi) AS n_history,
       quantile_cont(h.vhi, 0.3) AS p30, quantile_cont(h.vhi, 0.4) AS p40,
       quantile_cont(h.vhi, 0.6) AS p60, quantile_cont(h.vhi, 0.7) AS p70
FROM weeks w
LEFT JOIN numbered_weeks h ON h.collection = w.collection AND h.region = w.region
                          AND h.week_of_year = w.week_of_year AND h.year < w.year
GROUP BY ALL

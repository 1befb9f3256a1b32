-- uses: numbered_weeks
WITH periods AS (
    SELECT collection, region, vhi,
           unnest(['day', 'week']) AS grain, unnest([day_of_year, week_of_year]) AS period_no
    FROM numbered_weeks
    WHERE year < 2024
), deciles AS (
    SELECT collection, region, grain, period_no, count(vhi) AS n_values,
           quantile_cont(vhi, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS decile
    FROM periods
    GROUP BY ALL
)
SELECT collection, region, grain, period_no, n * 10 || '-' || (10 - n) * 10 AS band, n_values,
       decile[n] AS band_low, decile[10 - n] AS band_high
FROM (SELECT *, unnest(if(grain = 'day', [1], [1, 2, 3, 4])) AS n FROM deciles)

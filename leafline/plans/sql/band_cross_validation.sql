-- uses: valid_values
WITH history AS (
    SELECT collection, region, year(date) AS year, week(date) AS week, vhi
    FROM valid_values
    WHERE date < DATE '2024-01-01' AND isfinite(vhi)
), cases AS (
    SELECT collection, region, mean, list(history.vhi) AS others
    FROM (SELECT collection, region, year, week, avg(vhi) AS mean FROM history GROUP BY ALL) own
    JOIN history USING (collection, region, week)
    WHERE own.year <> history.year
    GROUP BY collection, region, own.year, week, mean
), bands AS (
    SELECT *, unnest(['10-90', '20-80', '30-70', '40-60']) AS band,
           unnest(list_aggregate(others, 'quantile_cont', [0.1, 0.2, 0.3, 0.4])) AS low,
           unnest(list_aggregate(others, 'quantile_cont', [0.9, 0.8, 0.7, 0.6])) AS high
    FROM cases
)
SELECT collection, region, band, count(*) AS n_cases,
       count(*) FILTER (low - mean > 1e-6) AS n_below,
       count(*) FILTER (mean - high > 1e-6) AS n_above,
       1 - (n_below + n_above) / n_cases AS coverage, avg(high - low) AS mean_width
FROM bands
GROUP BY collection, region, band

-- uses: valid_values
SELECT CASE grouping(region, year, month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'region' ELSE 'collection'
       END AS grain,
       collection, region, year, month,
       count(*) AS n_values, avg(vhi) AS mean_vhi, min(vhi) AS min_vhi, max(vhi) AS max_vhi
FROM (SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM valid_values)
GROUP BY collection, ROLLUP (region, year, month)

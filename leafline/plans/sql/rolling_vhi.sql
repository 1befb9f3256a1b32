-- uses: daily
SELECT *, (count(*) OVER short)::INT AS n_30, avg(vhi) OVER short AS mean_30,
       min(vhi) OVER short AS min_30,
       (count(*) OVER long)::INT AS n_90, avg(vhi) OVER long AS mean_90
FROM daily
WINDOW short AS (PARTITION BY collection, region ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING),
       long AS (PARTITION BY collection, region ORDER BY date RANGE INTERVAL 89 DAYS PRECEDING)

-- uses: daily
SELECT collection, region, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, vhi,
       bool_or(date = newest) AS is_ongoing
FROM (
    SELECT *, max(date) OVER (PARTITION BY collection, region) AS newest,
           row_number() OVER (PARTITION BY collection, region ORDER BY date)
               - row_number() OVER (PARTITION BY collection, region, vhi ORDER BY date) AS run
    FROM daily
)
GROUP BY collection, region, vhi, run
HAVING n_days >= 5

-- uses: daily
SELECT *, if(vhi < local_median, 'dip', 'peak') AS direction
FROM (
    SELECT *, median(vhi) OVER others AS local_median, (count(*) OVER others)::INT AS n_neighbours
    FROM daily
    WINDOW others AS (
        PARTITION BY collection, region ORDER BY date
        RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND INTERVAL 10 DAYS FOLLOWING EXCLUDE CURRENT ROW)
)
WHERE n_neighbours >= 3 AND round(abs(vhi - local_median), 6) > 25

-- uses: daily
WITH gaps AS (
    SELECT collection, region, date AS last_date,
           lead(date) OVER (PARTITION BY collection, region ORDER BY date) AS next_date
    FROM daily
    QUALIFY next_date - last_date - 1 > 14
)
SELECT g.*, (next_date - last_date - 1)::INT AS missing_days, count(obs_time) AS n_unused_rows,
       if(count(obs_time) = 0, 'not_delivered', 'unusable') AS cause
FROM gaps g
LEFT JOIN observations o ON o.collection = g.collection AND o.region_nr = g.region
                        AND obs_time::DATE > last_date AND obs_time::DATE < next_date
GROUP BY g.collection, region, last_date, next_date

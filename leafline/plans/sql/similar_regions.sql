-- uses: valid_values
WITH profiles AS (
    SELECT region, list(mean ORDER BY month) AS profile
    FROM (
        SELECT region, month(date) AS month,
               round(avg(if(isinf(vhi), if(vhi > 0, 100, 0), vhi)), 9) AS mean
        FROM valid_values
        WHERE collection = 'forest' AND date BETWEEN DATE '2024-04-01' AND DATE '2024-10-31'
        GROUP BY ALL
    )
    GROUP BY region
    HAVING count(*) = 7
), pairs AS (
    SELECT a.region, b.region AS similar_region, list_distance(a.profile, b.profile) AS distance
    FROM profiles a JOIN profiles b ON a.region <> b.region
)
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY distance, similar_region))::INT AS match_rank,
       similar_region, distance
FROM pairs
QUALIFY match_rank <= 5

-- uses: classed_weeks
WITH extent AS (
    SELECT collection, week_start, count(*) AS n_regions,
           count(*) FILTER (class_rank = 1) AS n_severe,
           count(*) FILTER (class_rank = 2) AS n_poor,
           count(*) FILTER (class_rank = 3) AS n_normal,
           count(*) FILTER (class_rank = 4) AS n_good,
           count(*) FILTER (class_rank = 5) AS n_healthy,
           avg((vhi < 40)::INT) AS stressed_share
    FROM classed_weeks
    GROUP BY ALL
)
SELECT e.*, p.stressed_share AS previous_share
FROM extent e LEFT JOIN extent p ON p.collection = e.collection AND p.week_start = e.week_start - 7

-- uses: classed_weeks
WITH moves AS (
    SELECT a.collection, a.class_rank AS from_rank, b.class_rank AS to_rank, count(*) AS n
    FROM classed_weeks a
    JOIN classed_weeks b
      ON b.collection = a.collection AND b.region = a.region AND b.week_start = a.week_start + 7
    GROUP BY ALL
), cells AS (
    SELECT if(i < 25, 'forest', 'vegetation') AS collection,
           (i // 5 % 5 + 1)::INT AS from_rank, (i % 5 + 1)::INT AS to_rank
    FROM range(50) AS numbers(i)
)
SELECT cells.*, coalesce(n, 0) AS n_transitions,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY collection, from_rank) AS share
FROM cells LEFT JOIN moves USING (collection, from_rank, to_rank)

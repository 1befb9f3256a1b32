-- uses: classed_weeks
WITH RECURSIVE moves AS (
    SELECT a.collection, a.region, a.class_rank, b.class_rank AS to_rank,
           count(*) / sum(count(*)) OVER (PARTITION BY a.collection, a.region, a.class_rank) AS share
    FROM classed_weeks a
    JOIN classed_weeks b
      ON b.collection = a.collection AND b.region = a.region AND b.week_start = a.week_start + 7
    WHERE year(b.week_start) < 2024
    GROUP BY a.collection, a.region, a.class_rank, b.class_rank
), chances(collection, region, weeks_ahead, class_rank, probability) AS (
    SELECT collection, region, 0, arg_max(class_rank, week_start), 1::DOUBLE
    FROM classed_weeks
    WHERE week_start <= DATE '2024-07-22'
    GROUP BY collection, region
    UNION ALL
    SELECT collection, region, weeks_ahead + 1, coalesce(to_rank, class_rank),
           sum(probability * coalesce(share, 1))
    FROM chances LEFT JOIN moves USING (collection, region, class_rank)
    WHERE weeks_ahead < 8
    GROUP BY ALL
)
SELECT collection, region, weeks_ahead, listed_rank AS class_rank,
       sum(if(c.class_rank = listed_rank, probability, 0)) AS probability
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS listed_rank FROM chances WHERE weeks_ahead > 0) c
GROUP BY collection, region, weeks_ahead, listed_rank

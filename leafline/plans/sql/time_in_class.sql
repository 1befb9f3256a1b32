-- uses: weekly, classes
WITH pairs AS (
    SELECT collection, region, year(week_start)::INT AS year,
           week(lead(week_start) OVER line) - week(week_start) AS length,
           least(vhi, lead(vhi) OVER line) AS bottom, greatest(vhi, lead(vhi) OVER line) AS top
    FROM weekly
    WHERE week(week_start) BETWEEN 20 AND 30
    WINDOW line AS (PARTITION BY collection, region, year(week_start) ORDER BY week_start)
    QUALIFY length IS NOT NULL
), shares AS (
    SELECT *, length * if(top = bottom, 1, (least(top, high) - greatest(bottom, low)) / (top - bottom))
                  AS spent
    FROM pairs JOIN classes ON top >= low AND bottom < high
)
SELECT collection, region, year, round(sum(spent))::INT AS span_weeks,
       sum(if(class_rank = 1, spent, 0)) AS severe_weeks,
       sum(if(class_rank = 2, spent, 0)) AS poor_weeks,
       sum(if(class_rank = 3, spent, 0)) AS normal_weeks,
       sum(if(class_rank = 4, spent, 0)) AS good_weeks,
       sum(if(class_rank = 5, spent, 0)) AS healthy_weeks
FROM shares
GROUP BY ALL

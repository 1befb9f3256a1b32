-- uses: weekly
WITH pairs AS (
    SELECT *, lead(week_start) OVER line AS next_week_start, lead(vhi) OVER line AS vhi_end
    FROM weekly
    WINDOW line AS (PARTITION BY collection, region ORDER BY week_start)
)
SELECT collection, region, week_start, threshold, next_week_start, vhi, vhi_end,
       if(vhi_end < vhi, 'down', 'up') AS direction,
       (threshold - vhi) / (vhi_end - vhi) * (next_week_start - week_start) AS days_after
FROM (SELECT *, unnest([20, 40, 60, 80]) AS threshold FROM pairs)
WHERE (vhi - threshold) * (vhi_end - threshold) < 0

-- uses: weekly
WITH marked AS (
    SELECT *, week_start - 7 IS DISTINCT FROM
                  lag(week_start) OVER (PARTITION BY collection, region ORDER BY week_start) AS starts
    FROM weekly
    WHERE vhi < 40
), spells AS (
    SELECT collection, region, first_week, max(week_start) AS last_week, count(*)::INT AS n_weeks,
           min(vhi) AS min_vhi, sum(40 - vhi) AS deficit
    FROM (
        SELECT *, max(if(starts, week_start, NULL))
                      OVER (PARTITION BY collection, region ORDER BY week_start) AS first_week
        FROM marked
    )
    GROUP BY ALL
)
SELECT s.*, w.vhi IS NOT NULL AS recovered
FROM spells s
LEFT JOIN weekly w ON w.collection = s.collection AND w.region = s.region
                  AND w.week_start = s.last_week + 7

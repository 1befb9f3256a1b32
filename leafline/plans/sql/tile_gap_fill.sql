-- uses: weekly, report_maps, edge_neighbours
WITH RECURSIVE filled(collection, week_start, region, vhi, fill_round)
USING KEY (collection, week_start, region) AS (
    SELECT collection, week_start, region, vhi, 0
    FROM weekly SEMI JOIN tiles USING (region)
    WHERE year(week_start) = 2024
    UNION ALL
    SELECT f.collection, f.week_start, neighbour, avg(f.vhi), f.fill_round + 1
    FROM filled f
    JOIN edge_neighbours n ON n.region = f.region
    ANTI JOIN recurring.filled k
           ON k.collection = f.collection AND k.week_start = f.week_start AND k.region = neighbour
    GROUP BY ALL
)
SELECT collection, week_start, region, vhi, fill_round
FROM (SELECT *, monday AS week_start FROM report_maps)
LEFT JOIN filled USING (collection, week_start, region)

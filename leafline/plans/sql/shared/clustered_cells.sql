-- uses: weekly, edge_neighbours
WITH RECURSIVE cells AS (
    SELECT * FROM weekly SEMI JOIN tiles USING (region) WHERE vhi < 40
), reach(collection, week_start, region, origin) AS (
    SELECT collection, week_start, region, region FROM cells
    UNION
    SELECT c.collection, c.week_start, c.region, r.origin
    FROM reach r
    JOIN edge_neighbours n ON n.region = r.region
    JOIN cells c
      ON c.collection = r.collection AND c.week_start = r.week_start AND c.region = n.neighbour
    WHERE r.origin < c.region
)
SELECT collection, week_start, region, vhi, min(origin) AS cluster_region
FROM reach JOIN cells USING (collection, week_start, region)
GROUP BY ALL

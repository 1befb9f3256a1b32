-- uses: clustered_cells
WITH RECURSIVE cells AS (
    SELECT *, dense_rank() OVER (ORDER BY collection, week_start, cluster_region) AS patch
    FROM clustered_cells
), links AS (
    SELECT DISTINCT unnest([a.patch, b.patch]) AS patch, unnest([b.patch, a.patch]) AS linked
    FROM cells a
    JOIN cells b
      ON b.collection = a.collection AND b.region = a.region AND b.week_start = a.week_start + 7
), reach(patch, origin) AS (
    SELECT patch, patch FROM cells
    UNION
    SELECT linked, origin FROM reach JOIN links USING (patch) WHERE origin < linked
), members AS (
    SELECT *, count(*) OVER (PARTITION BY event, week_start) AS n_in_week
    FROM cells JOIN (SELECT patch, min(origin) AS event FROM reach GROUP BY patch) USING (patch)
)
SELECT collection, min(week_start) AS first_week,
       first(region ORDER BY week_start, region) AS origin_region, max(week_start) AS last_week,
       count(*) AS n_cells, count(DISTINCT region) AS n_regions, max(n_in_week) AS peak_regions,
       min(vhi) AS min_vhi
FROM members
GROUP BY collection, event

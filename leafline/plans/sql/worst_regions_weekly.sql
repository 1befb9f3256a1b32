-- uses: weekly, tiles
SELECT collection, week_start,
       (row_number() OVER (PARTITION BY collection, week_start ORDER BY vhi, region))::INT AS position,
       region, label, vhi, count(*) OVER (PARTITION BY collection, week_start) AS n_regions
FROM weekly JOIN tiles USING (region)
QUALIFY position <= 10

-- uses: valid_values
WITH seasons AS (
    SELECT collection, region, year(date)::INT AS year, count(*) AS n_values,
           round(avg(vhi), 9) AS season_vhi
    FROM valid_values
    WHERE week(date) BETWEEN 20 AND 30
    GROUP BY ALL
)
SELECT s.*, count(*)::INT AS n_years,
       (1 + count(*) FILTER (o.season_vhi < s.season_vhi))::INT AS worst_rank,
       max(o.season_vhi) FILTER (o.year = s.year - 1) AS previous_vhi,
       coalesce(bool_and(o.season_vhi > s.season_vhi) FILTER (o.year < s.year), false) AS is_record_low
FROM seasons s JOIN seasons o ON o.collection = s.collection AND o.region = s.region
GROUP BY ALL

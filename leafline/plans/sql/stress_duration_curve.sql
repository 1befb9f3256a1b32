-- uses: spells
WITH lengths AS (
    SELECT l.collection, l.n_weeks,
           count(*) FILTER (s.n_weeks > l.n_weeks OR recovered) AS n_at_risk,
           count(*) FILTER (s.n_weeks = l.n_weeks AND recovered) AS n_recovered,
           count(*) FILTER (s.n_weeks = l.n_weeks AND NOT recovered) AS n_lost
    FROM (SELECT DISTINCT collection, n_weeks FROM spells) l
    JOIN spells s ON s.collection = l.collection AND s.n_weeks >= l.n_weeks
    GROUP BY ALL
)
SELECT *, product(1 - n_recovered / greatest(n_at_risk, 1))
              OVER (PARTITION BY collection ORDER BY n_weeks) AS still_stressed_share
FROM lengths

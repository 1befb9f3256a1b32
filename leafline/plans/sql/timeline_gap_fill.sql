-- uses: daily
WITH gaps AS (
    SELECT *, lead(date) OVER series - date AS span, lead(vhi) OVER series AS next_vhi
    FROM daily
    WINDOW series AS (PARTITION BY collection, region ORDER BY date)
    QUALIFY span BETWEEN 2 AND 15
)
SELECT *, false AS is_filled FROM daily
UNION ALL
SELECT collection, region, date + n::INT, (vhi * (span - n) + next_vhi * n) / span, true
FROM (SELECT *, unnest(range(1, span)) AS n FROM gaps)

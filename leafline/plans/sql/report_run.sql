-- uses: season_pieces, tiles
WITH weeks AS (
    SELECT t.*, count(week_of_year) AS n_weeks, count(vhi) AS n_valued_weeks,
           count(p30) AS n_banded_weeks, min(vhi) AS min_vhi, max(vhi) AS max_vhi
    FROM tiles t
    LEFT JOIN report_weeks w
           ON w.region = t.region AND collection = 'forest' AND week_of_year BETWEEN 20 AND 30
    GROUP BY ALL
)
SELECT w.*, count(piece_no) AS n_pieces, count(*) FILTER (class_rank <= 2) AS n_stressed_pieces
FROM weeks w LEFT JOIN season_pieces p ON p.region = w.region AND collection = 'forest'
GROUP BY ALL

-- uses: weekly, tiles
WITH around AS (
    SELECT a.region, b.region AS neighbour
    FROM tiles a
    JOIN tiles b ON greatest(abs(a.tile_row - b.tile_row), abs(a.tile_col - b.tile_col)) <= 1
    WHERE a.region <> b.region
)
SELECT w.*, count(*)::INT AS n_neighbours, avg(n.vhi) AS neighbour_vhi,
       round(avg(n.vhi) - w.vhi, 6) AS shortfall
FROM weekly w
JOIN around a ON a.region = w.region
JOIN weekly n ON n.collection = w.collection AND n.week_start = w.week_start AND n.region = neighbour
GROUP BY w.collection, w.region, w.week_start, w.vhi
HAVING n_neighbours >= 2 AND shortfall > 20

-- uses: report_weeks, classes
WITH pairs AS (
    SELECT collection, region, week_of_year AS x0, round(vhi, 9) AS y0,
           lead(week_of_year) OVER line AS x1, round(lead(vhi) OVER line, 9) AS y1
    FROM report_weeks
    WINDOW line AS (PARTITION BY collection, region ORDER BY week_of_year)
    QUALIFY x0 >= 20 AND x1 <= 30 AND y0 IS NOT NULL AND y1 IS NOT NULL
), points AS (
    SELECT collection, region, x0, y0, x0::DOUBLE AS x, y0 AS y FROM pairs
    UNION ALL
    SELECT collection, region, x0, y0, x1, y1 FROM pairs
    UNION ALL
    SELECT collection, region, x0, y0, x0 + (high - y0) / (y1 - y0) * (x1 - x0), high
    FROM pairs JOIN classes ON high > least(y0, y1) AND high < greatest(y0, y1)
), pieces AS (
    SELECT collection, region, x0 AS pair_week, (row_number() OVER pair)::INT AS piece_no,
           x AS week_of_year, lead(x) OVER pair AS week_of_year_end,
           y AS vhi, lead(y) OVER pair AS vhi_end
    FROM points
    WINDOW pair AS (PARTITION BY collection, region, x0 ORDER BY x, abs(y - y0))
)
SELECT pieces.*, class_rank, vhi_class, colour
FROM pieces JOIN classes ON (vhi + vhi_end) / 2 >= low AND (vhi + vhi_end) / 2 < high

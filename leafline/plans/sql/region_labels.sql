-- uses: timeline, tiles
SELECT region, coalesce(any_value(label), '') AS label, tile_row, tile_col,
       count(collection) AS n_timeline_rows,
       CASE WHEN tile_row IS NULL THEN 'no_tile' WHEN count(collection) = 0 THEN 'no_data'
            ELSE 'placed' END AS status
FROM timeline FULL JOIN tiles USING (region)
GROUP BY region, tile_row, tile_col

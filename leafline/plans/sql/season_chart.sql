-- uses: report_weeks, tiles
SELECT region, week_of_year, unnest(['30-70', '40-60']) AS band, vhi,
       unnest([p30, p40]) AS band_low, unnest([p70, p60]) AS band_high, label, tile_row, tile_col
FROM report_weeks JOIN tiles USING (region)
WHERE collection = 'forest' AND week_of_year BETWEEN 20 AND 30

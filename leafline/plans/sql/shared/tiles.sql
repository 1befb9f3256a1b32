SELECT region_nr AS region, coalesce(region_name, '') AS label, tile_row, tile_col FROM region_tiles

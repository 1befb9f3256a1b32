-- uses: tiles
SELECT a.region, b.region AS neighbour
FROM tiles a JOIN tiles b ON abs(a.tile_row - b.tile_row) + abs(a.tile_col - b.tile_col) = 1

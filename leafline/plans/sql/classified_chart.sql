-- uses: season_pieces, tiles
SELECT * EXCLUDE (collection, class_rank)
FROM season_pieces JOIN tiles USING (region)
WHERE collection = 'forest'

-- uses: season_pieces
SELECT * EXCLUDE (vhi_class, colour) FROM season_pieces WHERE region IS NOT NULL

-- uses: season_pieces, tiles
SELECT region, class_rank, c.vhi_class, c.colour, count(piece_no) AS n_pieces
FROM (SELECT region, unnest([1, 2, 3, 4, 5]) AS class_rank FROM tiles)
JOIN classes c USING (class_rank)
LEFT JOIN (FROM season_pieces WHERE collection = 'forest') USING (region, class_rank)
GROUP BY ALL

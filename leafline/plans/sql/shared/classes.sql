-- NaN sorts above every number, so the top class has no upper end.
SELECT class_rank, vhi_class, colour, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES
    (1, 'Severe stress', '#7f0000', '-inf', '20'),
    (2, 'Poor / dry', '#d7301f', '20', '40'),
    (3, 'Near-normal', '#fdae61', '40', '60'),
    (4, 'Good', '#66bd63', '60', '80'),
    (5, 'Very healthy', '#1a9850', '80', 'nan')
) AS scale(class_rank, vhi_class, colour, low, high)

-- uses: tiles
SELECT *, DATE '2024-01-01' + 7 * unnest(range(53))::INT AS monday
FROM (SELECT *, unnest(['forest', 'vegetation']) AS collection FROM tiles)

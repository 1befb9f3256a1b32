WITH split AS (
    SELECT layout_file, line_no, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields,
           strpos(fields[1], '|') AS bar, left(fields[1], bar - 1) AS code
    FROM layout_lines
), typed AS (
    SELECT layout_file, line_no, try_cast(code AS BIGINT) AS region,
           substr(fields[1], bar + 1) AS label,
           try_cast(fields[2] AS BIGINT) AS tile_row, try_cast(fields[3] AS BIGINT) AS tile_col
    FROM split
    WHERE len(fields) = 3 AND bar > 0 AND regexp_full_match(code || fields[2] || fields[3], '[0-9]+')
)
SELECT *, count(*) OVER (PARTITION BY region) > 1 AS is_repeated
FROM typed
WHERE region IS NOT NULL AND tile_row IS NOT NULL AND tile_col IS NOT NULL

SELECT *, doc IS NOT NULL AS is_readable,
       list_filter(json_extract(doc, '$.links[*]'), lambda l: (l ->> 'rel') = 'next')[1] AS next_link
FROM (
    SELECT * EXCLUDE (body),
           CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
                THEN body END AS doc
    FROM catalog_pages
)

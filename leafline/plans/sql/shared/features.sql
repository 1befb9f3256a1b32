-- uses: parsed_pages
SELECT *, feature ->> 'id' AS item_id,
       CASE WHEN regexp_full_match(feature ->> '$.properties.datetime',
                                   '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN epoch_us(try_cast(feature ->> '$.properties.datetime' AS TIMESTAMPTZ))
       END AS item_micros
FROM (
    SELECT crawl_id, page_id, fetched_at,
           unnest(listed) AS feature, generate_subscripts(listed, 1)::INT AS feature_no
    FROM (SELECT *, json_extract(doc, '$.features[*]') AS listed FROM parsed_pages)
)

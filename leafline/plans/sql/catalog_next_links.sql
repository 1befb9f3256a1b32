-- uses: parsed_pages
SELECT page_id, crawl_id, is_readable,
       if(is_readable, coalesce(json_array_length(doc, '$.features'), 0), NULL)::INT AS n_features,
       next_link ->> 'href' AS next_href
FROM parsed_pages

-- uses: parsed_pages
SELECT catalog_name, crawl_id,
       lag(crawl_id) OVER in_order AS previous_crawl_id,
       lead(crawl_id) OVER in_order IS NULL AS is_latest
FROM parsed_pages
GROUP BY catalog_name, crawl_id
HAVING bool_and(is_readable) AND bool_or(next_link IS NULL)
WINDOW in_order AS (PARTITION BY catalog_name ORDER BY max(fetched_at), crawl_id)

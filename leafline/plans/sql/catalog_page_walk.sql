-- uses: parsed_pages
WITH RECURSIVE first_copies AS (
    SELECT crawl_id, page_id, request_url, fetched_at, is_readable,
           nullif(next_link ->> 'href', '') AS address
    FROM parsed_pages
    QUALIFY row_number() OVER (PARTITION BY crawl_id, request_url ORDER BY fetched_at, page_id) = 1
), linked AS (
    SELECT a.*, b.page_id AS next_page,
           row_number() OVER (PARTITION BY a.crawl_id ORDER BY a.fetched_at, a.page_id) AS landed_no
    FROM first_copies a
    LEFT JOIN first_copies b ON b.crawl_id = a.crawl_id AND b.request_url = a.address
), walk(page_id, trail) AS (
    SELECT page_id, [page_id] FROM linked WHERE landed_no = 1
    UNION ALL
    SELECT next_page, list_append(trail, next_page)
    FROM walk JOIN linked USING (page_id)
    WHERE NOT list_contains(trail, next_page)
)
SELECT crawl_id, len(trail)::INT AS step, page_id,
       CASE WHEN NOT is_readable THEN 'failed' WHEN address IS NULL THEN 'end'
            WHEN next_page IS NULL THEN 'dangling' WHEN list_contains(trail, next_page) THEN 'loop'
       END AS ending
FROM walk JOIN linked USING (page_id)

-- uses: manifest
SELECT crawl_id, target_path, href, is_current, row_number() OVER so_far AS queue_no,
       CASE WHEN sum(fails::INT) OVER so_far = 0 THEN 'done'
            WHEN sum(fails::INT) OVER so_far = 1 AND fails THEN 'failed'
            ELSE 'pending' END AS state
FROM (
    SELECT *, EXISTS (FROM download_errors e WHERE e.href = manifest.href) AS fails
    FROM manifest
    WHERE action = 'fetch'
)
WINDOW so_far AS (PARTITION BY crawl_id ORDER BY listing_no)

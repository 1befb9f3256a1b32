-- uses: complete_crawls
SELECT catalog_name, crawl_id, min(fetched_at) AS started_at, max(fetched_at) AS finished_at,
       count(*) AS n_pages, count(*) FILTER (coalesce(http_status, 0) <> 200) AS n_failed_pages,
       count(*) FILTER (http_status = 200 AND doc IS NULL) AS n_unreadable_pages,
       coalesce(sum(json_array_length(doc, '$.features')), 0)::BIGINT AS n_features,
       crawl_id IN (SELECT crawl_id FROM complete_crawls) AS is_complete
FROM parsed_pages
GROUP BY catalog_name, crawl_id

-- uses: manifest
WITH earlier AS (
    SELECT c.crawl_id, m.target_path, m.href AS old_href
    FROM complete_crawls c JOIN manifest m ON m.crawl_id = c.previous_crawl_id
), both_sides AS (
    SELECT crawl_id, target_path, old_href, href
    FROM earlier FULL JOIN manifest USING (crawl_id, target_path)
)
SELECT catalog_name, crawl_id, target_path, previous_crawl_id,
       CASE WHEN old_href IS NULL THEN 'added' WHEN href IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       old_href, href
FROM both_sides JOIN complete_crawls USING (crawl_id)
WHERE previous_crawl_id IS NOT NULL AND old_href IS DISTINCT FROM href

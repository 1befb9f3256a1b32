-- uses: listings
SELECT target_path, crawl_id, page_id, is_current
FROM listings
WHERE file_name <> '' AND (is_current OR target_path NOT IN (SELECT file_path FROM stored_files))
QUALIFY 1 = row_number() OVER (
    PARTITION BY target_path, if(is_current, crawl_id, NULL) ORDER BY listing_no)

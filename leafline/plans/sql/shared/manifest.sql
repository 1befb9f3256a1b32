-- uses: listings, complete_crawls
SELECT *,
       CASE WHEN file_name = ''
              OR (NOT is_current AND target_path IN (SELECT file_path FROM stored_files))
            THEN 'skip' ELSE 'fetch' END AS action
FROM listings JOIN complete_crawls USING (crawl_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY crawl_id, target_path ORDER BY if(is_current, -listing_no, listing_no))

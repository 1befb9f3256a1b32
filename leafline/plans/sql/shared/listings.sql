-- uses: assets
SELECT crawl_id, page_id, href, file_name,
       CASE WHEN file_name ILIKE '%forest%' THEN 'forest'
            WHEN file_name ILIKE '%vegetation%' THEN 'vegetation' END AS collection,
       coalesce(collection || '/', '') || file_name AS target_path,
       contains(file_name, '_current_') AS is_current,
       row_number() OVER (ORDER BY fetched_at, page_id, feature_no, asset_no) AS listing_no
FROM assets
WHERE media_type = 'application/vnd.apache.parquet' AND href IS NOT NULL

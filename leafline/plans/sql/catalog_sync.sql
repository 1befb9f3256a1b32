-- uses: manifest
SELECT crawl_id, target_path, collection, file_name, href, action FROM manifest

-- uses: manifest
SELECT coalesce(file_path, target_path) AS file_path,
       CASE WHEN target_path IS NULL THEN 'orphan' WHEN file_path IS NULL THEN 'missing'
            ELSE 'empty' END AS finding,
       size_bytes
FROM (SELECT DISTINCT target_path FROM manifest WHERE is_latest AND target_path <> '')
FULL JOIN stored_files s ON s.file_path = target_path
WHERE target_path IS NULL OR s.file_path IS NULL OR size_bytes = 0

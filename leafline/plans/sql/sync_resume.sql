-- uses: downloads
SELECT crawl_id, target_path, href, queue_no, state,
       if(state = 'done' AND NOT is_current, 'skip', 'fetch') AS restart_action
FROM downloads

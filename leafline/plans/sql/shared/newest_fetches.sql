SELECT * FROM current_fetches
QUALIFY rank() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1

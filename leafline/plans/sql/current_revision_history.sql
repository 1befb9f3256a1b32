WITH downloads AS (
    SELECT file_name, region_nr AS region, obs_time, fetched_at, fetch_id,
           round(avg(vhi_mean), 9) AS vhi
    FROM current_fetches
    WHERE (availability_percentage > 40 OR isnan(availability_percentage))
      AND region_nr IS NOT NULL AND obs_time IS NOT NULL AND NOT isnan(vhi_mean)
    GROUP BY ALL
), changes AS (
    SELECT *, row_number() OVER in_order AS download_no,
           count(*) OVER (PARTITION BY file_name, region, obs_time) AS n_downloads
    FROM downloads
    WINDOW in_order AS (PARTITION BY file_name, region, obs_time ORDER BY fetched_at, fetch_id)
    QUALIFY vhi IS DISTINCT FROM lag(vhi) OVER in_order
)
SELECT file_name, region, obs_time, (row_number() OVER in_order)::INT AS version_no, vhi,
       coalesce(lead(download_no) OVER in_order, n_downloads + 1) - download_no AS n_fetches,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY file_name, region, obs_time ORDER BY download_no)

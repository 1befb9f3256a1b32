-- uses: usable
WITH readings AS (
    SELECT *, regexp_replace(file_name, '(_r[0-9]+)?([.][^?#]*).*', '\2') AS file,
           published_at = min(published_at) OVER issues AS is_first,
           published_at = max(published_at) OVER issues AS is_latest
    FROM usable
    WHERE region IS NOT NULL AND obs_time BETWEEN DATE '1971-01-01' AND published_at
    WINDOW issues AS (PARTITION BY collection, region, obs_time, file)
), compared AS (
    SELECT *, count(DISTINCT published_at) OVER issues AS n_issues,
           round(avg(vhi_mean) FILTER (is_first) OVER issues, 9)
               IS DISTINCT FROM round(avg(vhi_mean) FILTER (is_latest) OVER issues, 9) AS differs
    FROM readings
    WINDOW issues AS (PARTITION BY collection, region, obs_time, file)
)
SELECT collection, region, obs_time, max(n_issues) AS n_publications,
       round(avg(vhi_mean) FILTER (is_first), 9) AS first_vhi,
       round(avg(vhi_mean) FILTER (is_latest), 9) AS latest_vhi, round(avg(vhi_mean), 9) AS vhi,
       floor(greatest(least(vhi, 80), 0) / 20) <> floor(greatest(least(latest_vhi, 80), 0) / 20)
           AS changes_class
FROM compared
GROUP BY collection, region, obs_time
HAVING bool_or(differs)

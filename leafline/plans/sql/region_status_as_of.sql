-- uses: usable, report_maps
WITH readings AS (
    SELECT * FROM usable WHERE obs_time IS NOT NULL AND NOT isnan(vhi_mean)
), newest AS (
    SELECT monday AS as_of, m.collection, m.region, max(obs_time) AS obs_time
    FROM report_maps m
    LEFT JOIN readings r ON r.collection = m.collection AND r.region = m.region
                        AND obs_time < monday AND published_at < monday
    GROUP BY ALL
)
SELECT n.*, avg(vhi_mean) AS vhi, (as_of - n.obs_time::DATE)::INT AS age_days
FROM newest n
LEFT JOIN readings r ON r.collection = n.collection AND r.region = n.region
                    AND r.obs_time = n.obs_time AND published_at < as_of
GROUP BY ALL

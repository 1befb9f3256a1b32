-- uses: timeline, classes
SELECT collection, region, obs_time, vhi, class_rank, vhi_class, colour, is_missing
FROM (
    SELECT *, vhi IS NULL OR isnan(vhi) AS is_missing, if(is_missing, 100, round(vhi, 9)) AS tested
    FROM timeline
) JOIN classes ON tested >= low AND tested < high

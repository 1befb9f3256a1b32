-- uses: weekly
SELECT collection, region, count(*) AS n_pairs, sum(sign(slope))::BIGINT AS kendall_s,
       median(slope) AS sen_slope
FROM (
    SELECT a.collection, a.region,
           (b.vhi - a.vhi) / (isoyear(b.week_start) - isoyear(a.week_start)) AS slope
    FROM weekly a
    JOIN weekly b ON b.collection = a.collection AND b.region = a.region
                 AND week(b.week_start) = week(a.week_start) AND b.week_start > a.week_start
)
GROUP BY ALL

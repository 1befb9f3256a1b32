WITH trimmed AS (
    SELECT collection, nullif(trim(region_nr, ' '), '') AS r, nullif(trim(obs_time, ' '), '') AS t,
           nullif(trim(vhi_mean, ' '), '') AS v, nullif(trim(availability_percentage, ' '), '') AS a,
           'NaN|[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' AS number
    FROM text_observations
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(r, '[+-]?\d+') THEN try_cast(r AS BIGINT) END AS region,
           CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}Z?)?')
                THEN try_cast(t AS TIMESTAMP) END AS obs_time,
           CASE WHEN regexp_full_match(v, number) THEN try_cast(v AS DOUBLE) END AS vhi_mean,
           CASE WHEN regexp_full_match(a, number) THEN try_cast(a AS DOUBLE) END AS availability
    FROM trimmed
)
SELECT collection, region, obs_time::DATE AS date, dayofyear(obs_time)::INT AS day_of_year,
       avg(vhi_mean) AS vhi, count(*) AS n_rows
FROM typed
WHERE (r IS NULL) = (region IS NULL) AND (t IS NULL) = (obs_time IS NULL)
  AND (v IS NULL) = (vhi_mean IS NULL)
  AND collection IN ('forest', 'vegetation') AND (availability > 40 OR isnan(availability))
GROUP BY collection, region, obs_time

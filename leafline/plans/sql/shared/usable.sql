SELECT * EXCLUDE (region_nr), region_nr AS region
FROM observations
WHERE collection IN ('forest', 'vegetation')
  AND (availability_percentage > 40 OR isnan(availability_percentage))

-- uses: timeline
SELECT * FROM timeline WHERE region IS NOT NULL AND date IS NOT NULL AND NOT isnan(vhi)

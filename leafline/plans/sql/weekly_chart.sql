-- uses: report_weeks, tiles
SELECT * EXCLUDE (collection) FROM report_weeks JOIN tiles USING (region) WHERE collection = 'forest'

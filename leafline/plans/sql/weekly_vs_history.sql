-- uses: report_weeks
SELECT * FROM report_weeks

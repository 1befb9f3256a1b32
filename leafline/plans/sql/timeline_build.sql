-- uses: timeline
SELECT collection, region, date, day_of_year, vhi FROM timeline

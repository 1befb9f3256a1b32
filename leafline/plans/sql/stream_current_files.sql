-- uses: newest_fetches
SELECT * FROM newest_fetches

-- uses: spells
SELECT * FROM spells

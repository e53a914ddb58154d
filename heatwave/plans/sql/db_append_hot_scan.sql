WITH /*feed_records*/
SELECT ts AS date, city, temperature FROM valid WHERE temperature > 40

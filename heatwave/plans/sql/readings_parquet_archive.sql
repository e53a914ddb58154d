WITH /*feed_records*/
SELECT ts, city, temperature FROM records

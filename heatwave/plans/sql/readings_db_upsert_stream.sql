WITH /*feed_records*/, /*stored_merges*/
SELECT city, date, temperature FROM parent

WITH /*feed_records*/, /*stored_merges*/
SELECT 'archive' AS sink, city, ts, temperature FROM records WHERE temperature > 35
UNION ALL SELECT 'database', city, date, temperature FROM parent

WITH /*feed_records*/
SELECT ts, count(*) AS n FROM records GROUP BY ts

WITH /*feed_records*/,
counts AS (SELECT city, count(*) AS n FROM valid GROUP BY city)
SELECT city, n FROM counts WHERE n >= 0.01 * (SELECT sum(n) FROM counts)

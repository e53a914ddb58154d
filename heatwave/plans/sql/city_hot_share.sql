WITH /*feed_records*/
SELECT city, count(*) AS n, count(*) FILTER (WHERE temperature > 35) AS above_35,
       count(*) FILTER (WHERE temperature > 40) AS above_40
FROM valid GROUP BY city

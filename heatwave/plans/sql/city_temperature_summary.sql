WITH /*feed_records*/
SELECT city, count(*) AS n, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature)::DOUBLE AS avg_temperature
FROM valid GROUP BY city

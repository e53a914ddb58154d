WITH /*feed_records*/
SELECT city, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, count(*) AS n,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature)::DOUBLE AS avg_temperature
FROM valid GROUP BY 1, 2

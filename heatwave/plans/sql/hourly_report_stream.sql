WITH /*feed_records*/,
timed AS (SELECT city, date_trunc('hour', ts) AS hour, temperature, received_at < date_trunc('hour', ts) + INTERVAL 3605 SECOND AS on_time FROM valid)
SELECT city, hour, count(*) FILTER (WHERE on_time) AS n_on_time, avg(temperature) FILTER (WHERE on_time) AS avg_on_time,
       count(*) FILTER (WHERE NOT on_time) AS n_late, avg(temperature) AS avg_temperature
FROM timed GROUP BY city, hour

WITH /*feed_records*/,
daily AS (SELECT city, CAST(timezone('UTC', ts) AS DATE) AS day, ts, temperature FROM valid)
SELECT city, day, max(temperature) AS max_temperature,
       min(ts) FILTER (WHERE temperature = mx) AS first_at
FROM (SELECT *, max(temperature) OVER (PARTITION BY city, day) AS mx FROM daily)
GROUP BY city, day

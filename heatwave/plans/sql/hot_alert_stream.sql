WITH /*feed_records*/,
spells AS (
  SELECT city, ts, temperature,
         count(*) FILTER (WHERE temperature <= 40) OVER (PARTITION BY city ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell,
         min(ts) FILTER (WHERE temperature <= 40) OVER (PARTITION BY city ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
  FROM accepted
)
SELECT city, min(ts) AS started_at, any_value(ended_at) AS ended_at, count(*) AS n, max(temperature) AS peak_temperature
FROM spells WHERE temperature > 40 GROUP BY city, spell

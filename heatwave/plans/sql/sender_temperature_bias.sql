WITH /*feed_records*/,
hourly AS (SELECT *, date_trunc('hour', timezone('UTC', ts)) AS hour FROM valid),
peers AS (
  SELECT sender_id, temperature,
         count(*) OVER (PARTITION BY city, hour) - count(*) OVER (PARTITION BY city, hour, sender_id) AS others,
         sum(temperature) OVER (PARTITION BY city, hour)
           - sum(temperature) OVER (PARTITION BY city, hour, sender_id) AS others_total
  FROM hourly
)
SELECT sender_id, count(*) AS n, round(avg(temperature - others_total / others), 6)::DOUBLE AS mean_difference
FROM peers WHERE others > 0 GROUP BY sender_id

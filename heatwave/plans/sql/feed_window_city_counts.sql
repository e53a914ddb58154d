WITH /*feed_records*/,
bucketed AS (SELECT city, to_timestamp(floor(epoch(ts) / 30) * 30) AS s FROM valid),
windows AS (
  SELECT city, s AS window_start FROM bucketed
  UNION ALL SELECT city, s - INTERVAL 30 SECOND FROM bucketed
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, city, count(*) AS n
FROM windows GROUP BY window_start, city

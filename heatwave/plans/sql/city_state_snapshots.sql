WITH /*feed_records*/,
batches AS (SELECT DISTINCT date_trunc('second', received_at) AS batch_start FROM feed_lines),
last_in_second AS (
  SELECT city, date_trunc('second', received_at) AS sec,
         max(line_id * 100000 + record_no) AS place, arg_max(temperature, line_id * 100000 + record_no) AS temperature
  FROM valid GROUP BY 1, 2
),
firsts AS (SELECT city, min(sec) AS first FROM last_in_second GROUP BY city),
grid AS (SELECT b.batch_start, f.city FROM batches b JOIN firsts f ON b.batch_start >= f.first),
filled AS (
  SELECT g.batch_start, g.city,
         arg_max(l.temperature, l.place) OVER (
           PARTITION BY g.city ORDER BY g.batch_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
  FROM grid g LEFT JOIN last_in_second l ON l.city = g.city AND l.sec = g.batch_start
)
SELECT batch_start, city, temperature, '(' || city || ',' || CAST(temperature AS VARCHAR) || ')' AS line
FROM filled

WITH /*feed_records*/,
hourly AS (SELECT *, date_trunc('hour', timezone('UTC', ts)) AS hour, temperature::HUGEINT AS t FROM valid),
cells AS (
  SELECT *, (count(*) OVER cell)::HUGEINT AS n, (sum(t) OVER cell)::HUGEINT AS total, (sum(t * t) OVER cell)::HUGEINT AS squares
  FROM hourly WINDOW cell AS (PARTITION BY city, hour)
)
SELECT line_id, record_no, sender_id, city, ts, temperature, total::DOUBLE / n::DOUBLE AS mean_temperature,
       sqrt((n * squares - total * total)::DOUBLE) / n::DOUBLE AS sd_temperature
FROM cells WHERE (n * t - total) * (n * t - total) > 9 * (n * squares - total * total)

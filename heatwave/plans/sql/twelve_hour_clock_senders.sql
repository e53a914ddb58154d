WITH /*feed_records*/,
flagged AS (
  SELECT sender_id, count(*) AS n,
         count(*) FILTER (WHERE abs(abs((epoch_us(received_at) - epoch_us(ts)) / 1e6) - 43200) < 900) AS shifted
  FROM valid GROUP BY sender_id
)
SELECT sender_id, n, shifted, shifted / n AS share, shifted / n >= 0.05 AS twelve_hour_clock FROM flagged

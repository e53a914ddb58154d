WITH /*feed_records*/,
lags AS (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM valid),
flagged AS (
  SELECT sender_id FROM lags GROUP BY sender_id
  HAVING count(*) FILTER (WHERE abs(abs(lag) - 43200) < 900) / count(*) >= 0.05
)
SELECT line_id, record_no, sender_id, city, ts,
       CASE WHEN lag > 0 THEN ts + INTERVAL 12 HOUR ELSE ts - INTERVAL 12 HOUR END AS corrected_ts, temperature
FROM lags WHERE sender_id IN (SELECT sender_id FROM flagged) AND abs(abs(lag) - 43200) < 900

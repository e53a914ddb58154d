WITH /*feed_records*/,
lags AS (SELECT sender_id, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM valid)
SELECT sender_id, count(*) AS n, min(lag)::DOUBLE AS min_lag_s, avg(lag)::DOUBLE AS avg_lag_s,
       max(lag)::DOUBLE AS max_lag_s
FROM lags GROUP BY sender_id

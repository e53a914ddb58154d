-- Each archived row with a ts in its two sliding windows (DuckDB dialect).
bucketed AS (
  SELECT ts, city, to_timestamp(floor(epoch(ts) / 30) * 30) AS s
  FROM archived_readings WHERE ts IS NOT NULL
),
windows AS (
  SELECT ts, city, s AS window_start FROM bucketed
  UNION ALL SELECT ts, city, s - INTERVAL 30 SECOND FROM bucketed
)

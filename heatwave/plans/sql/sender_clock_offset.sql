WITH /*feed_records*/,
fronts AS (
  SELECT sender_id, epoch(ts) - epoch(max(CASE WHEN ts <= received_at + INTERVAL 1 HOUR THEN ts END) OVER (
           ORDER BY line_id, record_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS off
  FROM valid
)
SELECT sender_id, count(*) AS n, CAST(median(off) AS DOUBLE) AS median_offset_s FROM fronts WHERE off IS NOT NULL GROUP BY sender_id

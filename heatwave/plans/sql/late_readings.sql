WITH /*feed_records*/,
marked AS (
  SELECT *, max(ts) OVER (ORDER BY line_id, record_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS mark
  FROM valid
)
SELECT line_id, record_no, city, ts, mark FROM marked WHERE ts < mark

WITH /*feed_records*/,
late AS (
  SELECT greatest(0, coalesce(CAST(epoch(max(ts) OVER (ORDER BY line_id, record_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch(ts) AS BIGINT), 0)) AS delay_s
  FROM valid
),
counts AS (SELECT delay_s, count(*) AS n FROM late GROUP BY delay_s)
SELECT delay_s, n, CAST(coalesce(sum(n) OVER (ORDER BY delay_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(n) OVER (ORDER BY delay_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / sum(n) OVER () AS DOUBLE) AS lost_share
FROM counts

WITH /*feed_records*/
SELECT line_id, record_no, city, ts AS date, temperature,
       lag(ts) OVER w AS prev_date, lag(temperature) OVER w AS prev_temperature,
       CASE WHEN lag(ts) OVER w IS NULL THEN 'insert' ELSE 'update' END AS change
FROM accepted
WINDOW w AS (PARTITION BY city ORDER BY line_id, record_no)

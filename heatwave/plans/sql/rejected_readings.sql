WITH /*feed_records*/
SELECT line_id, record_no, city, ts, temperature, prior_ts,
       CASE WHEN ts = prior_ts THEN 'tie' ELSE 'older' END AS reason
FROM scanned WHERE prior_ts IS NOT NULL AND ts <= prior_ts

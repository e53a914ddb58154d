WITH /*feed_records*/,
per_line AS (SELECT line_id, count(record_no) AS n FROM raw_records GROUP BY line_id)
SELECT date_trunc('second', d.received_at) AS second, count(*) AS lines,
       sum(coalesce(p.n, 0)) AS records
FROM deliveries d LEFT JOIN per_line p USING (line_id)
GROUP BY 1

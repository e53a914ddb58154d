SELECT value, count(DISTINCT line_id) AS deliveries, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id
FROM feed_lines GROUP BY value HAVING count(DISTINCT line_id) >= 2

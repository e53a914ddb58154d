SELECT line_id, count(*) AS copies FROM feed_lines GROUP BY line_id HAVING count(*) >= 2

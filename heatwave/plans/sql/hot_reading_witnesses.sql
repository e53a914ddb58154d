WITH /*feed_records*/
SELECT h.line_id, h.record_no, h.sender_id, h.city, h.ts, h.temperature,
       count(w.line_id) AS witnesses, count(w.line_id) FILTER (WHERE w.temperature > 40) AS hot_witnesses
FROM valid h LEFT JOIN valid w ON w.city = h.city AND w.sender_id <> h.sender_id
  AND w.ts BETWEEN h.ts - INTERVAL 30 SECOND AND h.ts + INTERVAL 30 SECOND
WHERE h.temperature > 40 GROUP BY ALL

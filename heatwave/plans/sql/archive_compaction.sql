WITH spellings AS (SELECT city, lower(trim(nfc_normalize(city))) AS city_key, count(*) AS n FROM archived_readings WHERE city IS NOT NULL GROUP BY city),
best AS (SELECT city_key, first(city ORDER BY n DESC, city) AS name FROM spellings GROUP BY city_key)
SELECT a.batch_id, a.ts, b.name AS city, a.temperature
FROM archived_readings a LEFT JOIN spellings s ON a.city = s.city LEFT JOIN best b USING (city_key)

WITH /*archive_windows*/
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, city, count(*) AS n
FROM windows GROUP BY window_start, city

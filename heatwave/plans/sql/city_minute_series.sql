WITH /*feed_records*/,
measured AS (SELECT city, date_trunc('minute', ts) AS minute, count(*) AS n, avg(temperature) AS t FROM valid GROUP BY 1, 2),
ends AS (
  SELECT *, lead(t) OVER w AS next_t, CAST((epoch(lead(minute) OVER w) - epoch(minute)) / 60 AS BIGINT) AS away
  FROM measured WINDOW w AS (PARTITION BY city ORDER BY minute)
),
steps AS (SELECT *, unnest(CASE WHEN away <= 60 THEN range(0, away) ELSE [0] END) AS step FROM ends)
SELECT city, minute + to_minutes(CAST(step AS BIGINT)) AS minute, CASE WHEN step = 0 THEN n ELSE 0 END AS n,
       round(CASE WHEN step = 0 THEN t ELSE t + (next_t - t) * step / away END, 6) AS temperature
FROM steps

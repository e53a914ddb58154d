WITH /*feed_records*/, /*stored_merges*/,
wcands AS (
  SELECT city, date, temperature, 0 AS priority, 0 AS ln, 0 AS rn FROM parent_temps WHERE temperature > 35
  UNION ALL SELECT city, ts, temperature, 1, line_id, record_no FROM acc WHERE temperature > 35
)
SELECT city, date, temperature FROM wcands
QUALIFY row_number() OVER (PARTITION BY city ORDER BY priority DESC, date DESC NULLS LAST, ln, rn) = 1

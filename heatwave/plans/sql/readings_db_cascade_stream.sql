WITH /*feed_records*/, /*stored_merges*/,
ccands AS (
  SELECT city, date, temperature, 2 AS priority, 0 AS ln, 0 AS rn FROM hot_temps
  UNION ALL SELECT city, date, temperature, 1, 0, 0 FROM parent_temps WHERE temperature > 40
  UNION ALL SELECT city, ts, temperature, 0, line_id, record_no FROM acc WHERE temperature > 40
),
child AS (
  SELECT city, date, temperature FROM ccands
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY date DESC NULLS LAST, priority DESC, ln, rn) = 1
)
SELECT 'parent' AS target, city, date, temperature FROM parent
UNION ALL SELECT 'child', city, date, temperature FROM child

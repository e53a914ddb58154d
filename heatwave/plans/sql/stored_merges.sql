-- Merges of valid feed records into the stored parent and child tables (DuckDB dialect).
acc AS (
  SELECT s.* FROM scanned s LEFT JOIN parent_temps p USING (city)
  WHERE (p.city IS NULL OR (p.date IS NOT NULL AND s.ts > p.date))
    AND (s.prior_ts IS NULL OR s.ts > s.prior_ts)
),
pcands AS (
  SELECT city, date, temperature, (date IS NULL) AS blocked, 1 AS priority, 0 AS ln, 0 AS rn
  FROM parent_temps
  UNION ALL
  SELECT city, ts, temperature, false, 0, line_id, record_no FROM valid
),
parent AS (
  SELECT city, date, temperature FROM pcands
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY blocked DESC, date DESC NULLS LAST,
                                                        priority DESC, ln, rn) = 1
)

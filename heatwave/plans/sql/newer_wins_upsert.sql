WITH /*feed_records*/
SELECT city, ts AS date, temperature FROM valid
QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC, line_id, record_no) = 1

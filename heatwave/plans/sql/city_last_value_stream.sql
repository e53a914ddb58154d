WITH /*feed_records*/
SELECT city, ts, temperature FROM valid
QUALIFY row_number() OVER (PARTITION BY city ORDER BY line_id DESC, record_no DESC) = 1

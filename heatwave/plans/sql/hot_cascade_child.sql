WITH /*feed_records*/
SELECT city, ts AS date, temperature FROM accepted WHERE temperature > 40
QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC) = 1

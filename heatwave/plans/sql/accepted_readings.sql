WITH /*feed_records*/
SELECT line_id, record_no, city, ts, temperature FROM accepted

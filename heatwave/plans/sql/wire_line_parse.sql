WITH /*feed_records*/
SELECT line_id, record_no, ts, city, temperature FROM records

WITH /*feed_records*/
SELECT line_id, record_no, record, reason FROM checked WHERE reason IS NOT NULL

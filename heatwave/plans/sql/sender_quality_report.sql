WITH /*feed_records*/,
per_sender AS (
  SELECT sender_id, count(*) AS records,
         count(*) FILTER (WHERE reason IS NULL) AS valid,
         count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
         count(*) FILTER (WHERE reason = 'missing_city') AS missing_city,
         count(*) FILTER (WHERE reason = 'bad_temperature') AS bad_temperature
  FROM checked GROUP BY sender_id
)
SELECT d.sender_id, count(*) AS lines,
       coalesce(any_value(p.records), 0) AS records, coalesce(any_value(p.valid), 0) AS valid,
       coalesce(any_value(p.bad_timestamp), 0) AS bad_timestamp,
       coalesce(any_value(p.missing_city), 0) AS missing_city,
       coalesce(any_value(p.bad_temperature), 0) AS bad_temperature
FROM deliveries d LEFT JOIN per_sender p USING (sender_id)
GROUP BY d.sender_id

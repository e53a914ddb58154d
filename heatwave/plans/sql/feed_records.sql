-- Wire records of each delivery once, typed permissively (DuckDB dialect).
deliveries AS (
  SELECT line_id, any_value(received_at) AS received_at, any_value(sender_id) AS sender_id,
         any_value(value) AS value
  FROM feed_lines GROUP BY line_id
),
split_values AS (
  SELECT line_id, received_at, sender_id,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '[\r\n]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(value, '[\r\n]+$', ''), '\r\n|\n|\r') END AS recs
  FROM deliveries
),
raw_records AS (
  SELECT line_id, received_at, sender_id, unnest(recs) AS record,
         unnest(range(1, len(recs) + 1)) AS record_no
  FROM split_values
),
fielded AS (SELECT *, string_split(record, ',') AS f FROM raw_records),
records AS (
  SELECT line_id, CAST(record_no AS INTEGER) AS record_no, received_at, sender_id, record,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', try_strptime(f[1], '%Y-%m-%d %H:%M:%S')) END AS ts,
         f[2] AS city,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS temperature
  FROM fielded
),
checked AS (
  SELECT *,
         CASE WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN city IS NULL OR city = '' THEN 'missing_city'
              WHEN temperature IS NULL THEN 'bad_temperature' END AS reason
  FROM records
),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
scanned AS (
  SELECT *, max(ts) OVER (PARTITION BY city ORDER BY line_id, record_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts
  FROM valid
),
accepted AS (SELECT * FROM scanned WHERE prior_ts IS NULL OR ts > prior_ts)

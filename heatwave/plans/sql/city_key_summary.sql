WITH /*feed_records*/
SELECT lower(trim(nfc_normalize(city))) AS city_key, count(DISTINCT city) AS spellings, count(*) AS n,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature)::DOUBLE AS avg_temperature
FROM valid GROUP BY 1

WITH /*feed_records*/,
per_city AS (SELECT city, count(*) AS n FROM valid GROUP BY city),
keyed AS (SELECT lower(trim(nfc_normalize(city))) AS city_key, city, n FROM per_city)
SELECT city_key, city, n FROM keyed
QUALIFY count(*) OVER (PARTITION BY city_key) >= 2

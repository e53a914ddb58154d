WITH /*text_tokens*/
SELECT word AS value, count(*) AS count FROM tokens GROUP BY word

WITH /*text_tokens*/,
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT word, n FROM counts WHERE n >= 0.001 * (SELECT sum(n) FROM counts)

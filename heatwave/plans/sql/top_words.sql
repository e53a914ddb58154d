WITH /*text_tokens*/,
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word COLLATE "C") AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word COLLATE "C" LIMIT 100

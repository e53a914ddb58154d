WITH /*text_tokens*/
SELECT word, count(*) AS n FROM tokens GROUP BY word

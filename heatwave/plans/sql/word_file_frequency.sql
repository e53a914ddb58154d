WITH /*text_tokens*/
SELECT word, count(DISTINCT file_name) AS files, count(*) AS n FROM tokens GROUP BY word

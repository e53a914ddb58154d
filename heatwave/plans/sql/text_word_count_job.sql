WITH /*text_tokens*/
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS value FROM tokens GROUP BY word

WITH /*text_tokens*/
SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM tokens

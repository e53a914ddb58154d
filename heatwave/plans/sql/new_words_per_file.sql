WITH /*text_tokens*/,
files AS (SELECT file_name, min(line_id) AS first_line FROM text_lines GROUP BY file_name),
pairs AS (SELECT DISTINCT file_name, word FROM tokens),
firsts AS (
  SELECT word, arg_min(p.file_name, f.first_line) AS file_name
  FROM pairs p JOIN files f USING (file_name) GROUP BY word
)
SELECT f.file_name,
       (SELECT count(*) FROM pairs p WHERE p.file_name = f.file_name) AS distinct_words,
       (SELECT count(*) FROM firsts x WHERE x.file_name = f.file_name) AS new_words
FROM files f

-- Tokens of every text line: split at single spaces after removing trailing spaces.
token_lists AS (
  SELECT line_id, file_name,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
),
tokens AS (
  SELECT line_id, file_name, unnest(toks) AS word, unnest(range(1, len(toks) + 1)) AS pos
  FROM token_lists
)

WITH /*text_tokens*/,
counts AS (SELECT file_name, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL),
scored AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word COLLATE "C") AS rank FROM scored WHERE score > 0
)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, n, score FROM ranked WHERE rank <= 10

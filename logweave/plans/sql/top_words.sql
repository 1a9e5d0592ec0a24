WITH tokens AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines),
counts AS (SELECT word, count(*)::BIGINT AS total FROM tokens GROUP BY word)
SELECT (row_number() OVER (ORDER BY total DESC, word))::INTEGER AS rank, word, total
FROM counts ORDER BY total DESC, word LIMIT 20

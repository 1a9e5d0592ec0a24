WITH fields AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM weblog_lines WHERE contains(value, '.htm'))
SELECT f[3] AS user_id, count(*)::BIGINT AS hits
FROM fields WHERE len(f) >= 3
GROUP BY 1 ORDER BY hits DESC, user_id

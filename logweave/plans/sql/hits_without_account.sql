WITH fields AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM weblog_lines WHERE contains(value, '.htm')),
hits AS (SELECT f[3] AS user_id, count(*)::BIGINT AS hits FROM fields WHERE len(f) >= 3 GROUP BY 1),
acc AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM account_lines)
SELECT user_id, hits FROM hits
WHERE user_id NOT IN (SELECT f[1] FROM acc WHERE len(f) >= 9)

WITH fields AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM weblog_lines WHERE contains(value, '.htm')),
hits AS (SELECT f[3] AS user_id, count(*)::BIGINT AS hits FROM fields WHERE len(f) >= 3 GROUP BY 1),
acc AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM account_lines)
SELECT h.user_id, h.hits, a.f[4] AS first_name, a.f[5] AS last_name
FROM hits h JOIN acc a ON a.f[1] = h.user_id
WHERE len(a.f) >= 9
ORDER BY hits DESC, user_id, first_name, last_name
LIMIT 10

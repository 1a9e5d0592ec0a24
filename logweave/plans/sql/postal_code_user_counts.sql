WITH acc AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM account_lines)
SELECT f[9] AS postal_code, count(DISTINCT f[1])::BIGINT AS users
FROM acc WHERE len(f) >= 9 GROUP BY 1

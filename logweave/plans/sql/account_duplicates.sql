WITH acc AS (
  SELECT value,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM account_lines)
SELECT f[1] AS user_id, count(*)::BIGINT AS lines, count(DISTINCT value)::BIGINT AS distinct_versions
FROM acc WHERE len(f) >= 9
GROUP BY 1 HAVING count(*) >= 2

WITH fields AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM weblog_lines WHERE contains(value, '.htm')),
reqs AS (SELECT f[3] AS user_id, f[1] AS ip FROM fields WHERE len(f) >= 3),
firsts AS (SELECT DISTINCT user_id FROM reqs ORDER BY user_id LIMIT 5)
SELECT user_id, list(ip ORDER BY ip) AS ips
FROM reqs WHERE user_id IN (SELECT user_id FROM firsts)
GROUP BY user_id ORDER BY user_id

WITH fields AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM weblog_lines WHERE contains(value, '.htm')),
hit_ids AS (SELECT DISTINCT f[3] AS user_id FROM fields WHERE len(f) >= 3),
acc AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM account_lines),
ranked AS (
  SELECT f[1] AS user_id, f[4] AS first_name, f[5] AS last_name,
         row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS rn
  FROM acc WHERE len(f) >= 9)
SELECT user_id, first_name, last_name FROM ranked
WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM hit_ids)

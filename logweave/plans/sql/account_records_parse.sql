WITH acc AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM account_lines)
SELECT file_name, line_no, f[1] AS user_id, f[4] AS first_name, f[5] AS last_name, f[9] AS postal_code
FROM acc WHERE len(f) >= 9

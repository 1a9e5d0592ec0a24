WITH acc AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM account_lines),
recs AS (SELECT f[9] AS postal_code, f[4] AS first_name, f[5] AS last_name FROM acc WHERE len(f) >= 9),
firsts AS (SELECT DISTINCT postal_code FROM recs ORDER BY postal_code LIMIT 5)
SELECT postal_code,
       list({'first_name': first_name, 'last_name': last_name} ORDER BY first_name, last_name) AS names
FROM recs WHERE postal_code IN (SELECT postal_code FROM firsts)
GROUP BY postal_code ORDER BY postal_code

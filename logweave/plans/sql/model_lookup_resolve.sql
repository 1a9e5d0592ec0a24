WITH t AS (
  SELECT line_no,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM model_lookup),
ranked AS (
  SELECT t[1] AS model, t[2] AS target, line_no,
         row_number() OVER (PARTITION BY t[1] ORDER BY line_no DESC) AS rn
  FROM t WHERE len(t) >= 2)
SELECT model, target, line_no FROM ranked WHERE rn = 1

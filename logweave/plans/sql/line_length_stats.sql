WITH l AS (
  SELECT file_name,
         length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS len
  FROM text_lines)
SELECT file_name, count(*)::BIGINT AS lines, min(len)::INTEGER AS min_length,
       max(len)::INTEGER AS max_length, avg(len)::DOUBLE AS avg_length
FROM l GROUP BY file_name

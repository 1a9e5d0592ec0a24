WITH v AS (
  SELECT file_name, file_time, line_no, value, string_split(value, ' ') AS t,
         try_strptime(regexp_extract(value, '^\S+ \S+ \S+ \[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM weblog_lines
  WHERE regexp_full_match(value, '^\S+ \S+ \S+ \[\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "\S+ \S+ \S+" \d{3} (?:\d+|-) "\S*" ".*"$', 's')),
valid AS (SELECT * FROM v WHERE ts IS NOT NULL)
, files AS (SELECT file_name, min(file_time) AS ft, max(ts) AS mx FROM valid GROUP BY file_name),
marks AS (
  SELECT file_name,
         max(mx) OVER (ORDER BY ft, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS wm
  FROM files)
SELECT v.file_name, v.line_no, timezone('UTC', v.ts) AS event_time, timezone('UTC', m.wm) AS watermark
FROM valid v JOIN marks m USING (file_name)
WHERE v.ts < m.wm

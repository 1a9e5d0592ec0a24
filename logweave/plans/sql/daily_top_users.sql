WITH v AS (
  SELECT file_name, file_time, line_no, value, string_split(value, ' ') AS t,
         try_strptime(regexp_extract(value, '^\S+ \S+ \S+ \[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM weblog_lines
  WHERE regexp_full_match(value, '^\S+ \S+ \S+ \[\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "\S+ \S+ \S+" \d{3} (?:\d+|-) "\S*" ".*"$', 's')),
valid AS (SELECT * FROM v WHERE ts IS NOT NULL)
, hits AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, t[3] AS user_id, count(*)::BIGINT AS hits
  FROM valid WHERE t[3] <> '-' AND contains(t[7], '.htm') GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY hits DESC, user_id) AS rank FROM hits)
SELECT event_date, rank::INTEGER AS rank, user_id, hits FROM ranked WHERE rank <= 3

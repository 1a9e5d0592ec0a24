WITH v AS (
  SELECT file_name, line_no, string_split(value, ' ') AS t,
         try_strptime(regexp_extract(value, '^\S+ \S+ \S+ \[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM weblog_lines
  WHERE regexp_full_match(value, '^\S+ \S+ \S+ \[\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "\S+ \S+ \S+" \d{3} (?:\d+|-) "\S*" ".*"$', 's')),
valid AS (SELECT * FROM v WHERE ts IS NOT NULL)
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, CAST(t[9] AS INTEGER) AS status,
       count(*)::BIGINT AS requests, sum(TRY_CAST(nullif(t[10], '-') AS BIGINT))::BIGINT AS bytes
FROM valid GROUP BY 1, 2

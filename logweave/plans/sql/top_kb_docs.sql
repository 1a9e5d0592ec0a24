WITH v AS (
  SELECT file_name, line_no, string_split(value, ' ') AS t,
         try_strptime(regexp_extract(value, '^\S+ \S+ \S+ \[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM weblog_lines
  WHERE regexp_full_match(value, '^\S+ \S+ \S+ \[\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "\S+ \S+ \S+" \d{3} (?:\d+|-) "\S*" ".*"$', 's')),
valid AS (SELECT * FROM v WHERE ts IS NOT NULL)
, docs AS (
  SELECT regexp_extract(split_part(t[7], '?', 1), '^/KBDOC-([0-9]+)\.html$', 1) AS doc_id
  FROM valid WHERE regexp_full_match(split_part(t[7], '?', 1), '/KBDOC-[0-9]+\.html')),
counts AS (SELECT doc_id, count(*)::BIGINT AS requests FROM docs GROUP BY doc_id)
SELECT (row_number() OVER (ORDER BY requests DESC, doc_id))::INTEGER AS rank, doc_id, requests
FROM counts ORDER BY requests DESC, doc_id LIMIT 10

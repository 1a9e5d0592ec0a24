SELECT file_name, line_no,
       (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INTEGER AS length
FROM weblog_lines WHERE contains(value, '.jpg')

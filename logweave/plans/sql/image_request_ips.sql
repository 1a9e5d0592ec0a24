SELECT file_name, line_no, split_part(value, ' ', 1) AS ip
FROM weblog_lines WHERE contains(value, '.jpg')

SELECT coalesce(count(*) FILTER (WHERE contains(value, 'a')), 0)::BIGINT AS lines_with_a,
       coalesce(count(*) FILTER (WHERE contains(value, 'b')), 0)::BIGINT AS lines_with_b
FROM text_lines

WITH valid AS (
  SELECT file_name, line_no, value FROM person_json
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.name') = 'VARCHAR'
    AND json_type(value, '$.address') = 'OBJECT'
    AND json_type(value, '$.address.street') = 'VARCHAR'
    AND json_type(value, '$.address.city') = 'VARCHAR'
    AND json_type(value, '$.children') = 'ARRAY'
    AND json_array_length(value, '$.children') > 0
    AND list_bool_and(list_transform(json_extract(value, '$.children[*]'),
          lambda c: json_type(c) = 'OBJECT' AND json_type(c, '$.name') = 'VARCHAR'
               AND json_type(c, '$.age') IN ('BIGINT', 'UBIGINT'))))
SELECT file_name, line_no, json_extract_string(value, '$.name') AS name,
       json_extract_string(value, '$.address.city') AS city,
       CAST(json_extract(value, '$.children[0].age') AS INTEGER) AS first_child_age
FROM valid

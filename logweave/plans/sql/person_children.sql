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
, kids AS (
  SELECT file_name, line_no, value, unnest(range(CAST(json_array_length(value, '$.children') AS BIGINT))) AS i FROM valid),
c AS (SELECT file_name, line_no, i, json_extract(value, '$.children[' || i || ']') AS c FROM kids)
SELECT file_name, line_no, i::INTEGER AS child_index, json_extract_string(c, '$.name') AS child_name,
       CAST(json_extract(c, '$.age') AS INTEGER) AS age,
       CASE WHEN json_type(c, '$.birthdate') = 'VARCHAR'
            THEN coalesce(timezone('UTC', try_strptime(json_extract_string(c, '$.birthdate'), '%Y-%m-%dT%H:%M:%S%z')),
                          try_strptime(json_extract_string(c, '$.birthdate'), '%Y-%m-%dT%H:%M:%SZ')) END
         AS birthdate
FROM c

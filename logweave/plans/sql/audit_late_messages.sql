WITH m AS (SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS v FROM audit_messages),
ok AS (
  SELECT *, try_strptime(substr(json_extract_string(v, '$.data[0].lastModified'), 1, 19), '%Y-%m-%dT%H:%M:%S') AS lm
  FROM m
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.header.security.userId') = 'VARCHAR'
    AND json_type(v, '$.header.security.organization') = 'VARCHAR'
    AND json_type(v, '$.data') = 'ARRAY' AND json_array_length(v, '$.data') >= 1
    AND json_type(v, '$.data[0].id') = 'VARCHAR'
    AND json_type(v, '$.data[0].lastModified') = 'VARCHAR'
    AND json_type(v, '$.data[0].properties.action') = 'VARCHAR'
    AND json_type(v, '$.data[0].properties.category') = 'VARCHAR'
    AND json_type(v, '$.data[0].properties.subCategory') = 'VARCHAR'
    AND json_type(v, '$.data[0].scope.chainCode') = 'VARCHAR'
    AND json_type(v, '$.data[0].scope.propertyCode') = 'VARCHAR'
    AND json_type(v, '$.data[0].properties.codes') = 'ARRAY'
    AND json_array_length(v, '$.data[0].properties.codes') >= 3
    AND json_type(v, '$.data[0].properties.dates') = 'ARRAY'
    AND json_array_length(v, '$.data[0].properties.dates') >= 2),
valid AS (SELECT * FROM ok WHERE lm IS NOT NULL)
SELECT topic, "partition", "offset", json_extract_string(v, '$.data[0].id') AS id, lm AS last_modified,
       timezone('UTC', "timestamp") AS kafka_ts,
       CAST(floor((epoch_us("timestamp") - epoch_us(lm)) / 1000000) AS BIGINT) AS delay_seconds
FROM valid
WHERE epoch_us("timestamp") - epoch_us(lm) > 3600000000

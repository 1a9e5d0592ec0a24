WITH m AS (
  SELECT topic, "partition", "offset" FROM tweet_messages
  UNION ALL SELECT topic, "partition", "offset" FROM audit_messages)
SELECT topic, "partition", min("offset") AS from_offset, (max("offset") + 1)::BIGINT AS until_offset,
       count(*)::BIGINT AS messages
FROM m GROUP BY topic, "partition"

-- Records per topic and frame schema id (bytes 1-4, signed big-endian).
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "value" FROM (
    SELECT topic, "partition", "offset", "value" FROM txn_records
    UNION ALL
    SELECT topic, "partition", "offset", "value" FROM sink_records
  )
), framed AS (
  SELECT topic, CAST(('0x' || substr(hex("value"), 3, 8)) AS BIGINT) AS raw_id
  FROM recs
  WHERE octet_length("value") >= 5 AND substr(hex("value"), 1, 2) = '00'
), counted AS (
  SELECT topic,
         CAST(CASE WHEN raw_id >= 2147483648 THEN raw_id - 4294967296 ELSE raw_id END AS INTEGER) AS schema_id,
         count(*) AS records
  FROM framed
  GROUP BY ALL
)
SELECT c.topic, c.schema_id, s.subject, s.version, c.records
FROM counted c LEFT JOIN schema_versions s ON s.schema_id = c.schema_id

-- The charge and failure topics as compaction leaves them: per topic, partition
-- and key bytes the record with the greatest offset, decoded against the topic's
-- schema (205: txn_id; 206: txn_id then error), each string a zigzag varint
-- length and its bytes.
WITH ranked AS (
  SELECT topic, "partition", "offset", "key", "value", "timestamp",
         row_number() OVER (PARTITION BY topic, "partition", "key" ORDER BY "offset" DESC) AS rn
  FROM sink_records
  WHERE "key" IS NOT NULL
), framed AS (
  SELECT topic, "partition", "offset", "key", "timestamp", hex("value") AS hx, octet_length("value") AS n,
         CASE topic WHEN 'charge-topic' THEN '000000CD' WHEN 'failed-transactions' THEN '000000CE' END AS expected_id
  FROM ranked
  WHERE rn = 1
), first_bytes AS (
  SELECT *,
         CASE WHEN n > 5 + 0 THEN CAST(('0x' || substr(hx, 2 * (5 + 0) + 1, 2)) AS BIGINT) END AS f1_b0,
         CASE WHEN n > 5 + 1 THEN CAST(('0x' || substr(hx, 2 * (5 + 1) + 1, 2)) AS BIGINT) END AS f1_b1,
         CASE WHEN n > 5 + 2 THEN CAST(('0x' || substr(hx, 2 * (5 + 2) + 1, 2)) AS BIGINT) END AS f1_b2,
         CASE WHEN n > 5 + 3 THEN CAST(('0x' || substr(hx, 2 * (5 + 3) + 1, 2)) AS BIGINT) END AS f1_b3,
         CASE WHEN n > 5 + 4 THEN CAST(('0x' || substr(hx, 2 * (5 + 4) + 1, 2)) AS BIGINT) END AS f1_b4
  FROM framed
), first_size AS (
  SELECT *, CASE WHEN f1_b0 < 128 THEN 1 WHEN f1_b0 IS NOT NULL AND f1_b1 < 128 THEN 2
              WHEN f1_b1 IS NOT NULL AND f1_b2 < 128 THEN 3 WHEN f1_b2 IS NOT NULL AND f1_b3 < 128 THEN 4
              WHEN f1_b3 IS NOT NULL AND f1_b4 < 128 THEN 5 WHEN f1_b4 IS NOT NULL THEN -2 ELSE -1 END AS f1_k FROM first_bytes
), first_value AS (
  SELECT *, (CASE WHEN f1_k >= 1 THEN f1_b0 % 128 ELSE 0 END)
         + (CASE WHEN f1_k >= 2 THEN (f1_b1 % 128) * 128 ELSE 0 END)
         + (CASE WHEN f1_k >= 3 THEN (f1_b2 % 128) * 16384 ELSE 0 END)
         + (CASE WHEN f1_k >= 4 THEN (f1_b3 % 128) * 2097152 ELSE 0 END)
         + (CASE WHEN f1_k >= 5 THEN (f1_b4 % 128) * 268435456 ELSE 0 END) AS f1_raw FROM first_size
), second_bytes AS (
  SELECT *, 5 + f1_k + f1_raw // 2 AS p2,
         CASE WHEN n > 5 + f1_k + f1_raw // 2 + 0 THEN CAST(('0x' || substr(hx, 2 * (5 + f1_k + f1_raw // 2 + 0) + 1, 2)) AS BIGINT) END AS f2_b0,
         CASE WHEN n > 5 + f1_k + f1_raw // 2 + 1 THEN CAST(('0x' || substr(hx, 2 * (5 + f1_k + f1_raw // 2 + 1) + 1, 2)) AS BIGINT) END AS f2_b1,
         CASE WHEN n > 5 + f1_k + f1_raw // 2 + 2 THEN CAST(('0x' || substr(hx, 2 * (5 + f1_k + f1_raw // 2 + 2) + 1, 2)) AS BIGINT) END AS f2_b2,
         CASE WHEN n > 5 + f1_k + f1_raw // 2 + 3 THEN CAST(('0x' || substr(hx, 2 * (5 + f1_k + f1_raw // 2 + 3) + 1, 2)) AS BIGINT) END AS f2_b3,
         CASE WHEN n > 5 + f1_k + f1_raw // 2 + 4 THEN CAST(('0x' || substr(hx, 2 * (5 + f1_k + f1_raw // 2 + 4) + 1, 2)) AS BIGINT) END AS f2_b4
  FROM first_value
), second_size AS (
  SELECT *, CASE WHEN f2_b0 < 128 THEN 1 WHEN f2_b0 IS NOT NULL AND f2_b1 < 128 THEN 2
              WHEN f2_b1 IS NOT NULL AND f2_b2 < 128 THEN 3 WHEN f2_b2 IS NOT NULL AND f2_b3 < 128 THEN 4
              WHEN f2_b3 IS NOT NULL AND f2_b4 < 128 THEN 5 WHEN f2_b4 IS NOT NULL THEN -2 ELSE -1 END AS f2_k FROM second_bytes
), second_value AS (
  SELECT *, (CASE WHEN f2_k >= 1 THEN f2_b0 % 128 ELSE 0 END)
         + (CASE WHEN f2_k >= 2 THEN (f2_b1 % 128) * 128 ELSE 0 END)
         + (CASE WHEN f2_k >= 3 THEN (f2_b2 % 128) * 16384 ELSE 0 END)
         + (CASE WHEN f2_k >= 4 THEN (f2_b3 % 128) * 2097152 ELSE 0 END)
         + (CASE WHEN f2_k >= 5 THEN (f2_b4 % 128) * 268435456 ELSE 0 END) AS f2_raw FROM second_size
), decoded AS (
  SELECT *,
         CASE WHEN n < 5 THEN 'short_header'
              WHEN substr(hx, 1, 2) <> '00' THEN 'bad_magic'
              WHEN expected_id IS NULL OR substr(hx, 3, 8) <> expected_id THEN 'unknown_schema'
              ELSE coalesce(
                CASE WHEN f1_k = -2 THEN 'bad_length' WHEN f1_k = -1 THEN 'truncated'
              WHEN f1_raw % 2 = 1 THEN 'bad_length' WHEN n - (5) - f1_k < f1_raw // 2 THEN 'truncated' END,
                CASE WHEN topic = 'failed-transactions' THEN
                CASE WHEN f2_k = -2 THEN 'bad_length' WHEN f2_k = -1 THEN 'truncated'
              WHEN f2_raw % 2 = 1 THEN 'bad_length' WHEN n - (p2) - f2_k < f2_raw // 2 THEN 'truncated' END END)
         END AS decode_error
  FROM second_value
)
-- A readable zigzag value is twice the string's byte length, which is its length in hex digits.
SELECT topic, "partition" AS src_partition, "key", "offset" AS src_offset,
       CASE WHEN decode_error IS NULL THEN decode(unhex(substr(hx, 2 * (5 + f1_k) + 1, CAST(f1_raw AS BIGINT)))) END AS txn_id,
       CASE WHEN decode_error IS NULL AND topic = 'failed-transactions'
            THEN decode(unhex(substr(hx, 2 * (p2 + f2_k) + 1, CAST(f2_raw AS BIGINT)))) END AS error,
       decode_error, "timestamp" AS ts
FROM decoded

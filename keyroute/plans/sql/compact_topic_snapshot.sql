-- The input topic as compaction leaves it: per partition and key bytes the record
-- with the greatest offset, none when that record is a tombstone, with the
-- transaction id and decode error of its frame.
WITH ranked AS (
  SELECT "partition", "offset", "key", "value", "timestamp",
         row_number() OVER (PARTITION BY "partition", "key" ORDER BY "offset" DESC) AS rn
  FROM txn_records
  WHERE "key" IS NOT NULL
), recs AS (
  SELECT "partition", "offset", "key", "value", "timestamp" FROM ranked WHERE rn = 1 AND "value" IS NOT NULL
), framed AS (
  SELECT *, hex("value") AS hx, octet_length("value") AS n FROM recs
), varint_bytes AS (
  SELECT *,
         CASE WHEN n >= 6 THEN CAST(('0x' || substr(hx, 11, 2)) AS BIGINT) END AS b0,
         CASE WHEN n >= 7 THEN CAST(('0x' || substr(hx, 13, 2)) AS BIGINT) END AS b1,
         CASE WHEN n >= 8 THEN CAST(('0x' || substr(hx, 15, 2)) AS BIGINT) END AS b2,
         CASE WHEN n >= 9 THEN CAST(('0x' || substr(hx, 17, 2)) AS BIGINT) END AS b3,
         CASE WHEN n >= 10 THEN CAST(('0x' || substr(hx, 19, 2)) AS BIGINT) END AS b4
  FROM framed
), varint_size AS (
  SELECT *,
         CASE WHEN b0 < 128 THEN 1 WHEN b0 IS NOT NULL AND b1 < 128 THEN 2
              WHEN b1 IS NOT NULL AND b2 < 128 THEN 3 WHEN b2 IS NOT NULL AND b3 < 128 THEN 4
              WHEN b3 IS NOT NULL AND b4 < 128 THEN 5 WHEN b4 IS NOT NULL THEN -2 ELSE -1 END AS k
  FROM varint_bytes
), varint_value AS (
  SELECT *,
         (CASE WHEN k >= 1 THEN b0 % 128 ELSE 0 END)
         + (CASE WHEN k >= 2 THEN (b1 % 128) * 128 ELSE 0 END)
         + (CASE WHEN k >= 3 THEN (b2 % 128) * 16384 ELSE 0 END)
         + (CASE WHEN k >= 4 THEN (b3 % 128) * 2097152 ELSE 0 END)
         + (CASE WHEN k >= 5 THEN (b4 % 128) * 268435456 ELSE 0 END) AS raw
  FROM varint_size
), decoded AS (
  SELECT "partition", "offset", "key", "timestamp", hx, k, raw,
         CASE WHEN "value" IS NULL THEN 'null_value'
              WHEN n < 5 THEN 'short_header'
              WHEN substr(hx, 1, 2) <> '00' THEN 'bad_magic'
              WHEN substr(hx, 3, 8) <> '00000065' THEN 'unknown_schema'
              WHEN k = -2 THEN 'bad_length'
              WHEN k = -1 THEN 'truncated'
              WHEN raw % 2 = 1 THEN 'bad_length'
              WHEN n - 5 - k < raw / 2 THEN 'truncated'
         END AS decode_error
  FROM varint_value
)
-- The id's bytes start after the header and the k varint bytes; a readable
-- zigzag value is twice the byte length, which is the id's length in hex digits.
SELECT "partition" AS src_partition, "key", "offset" AS src_offset,
       CASE WHEN decode_error IS NULL
            THEN decode(unhex(substr(hx, 2 * (5 + k) + 1, CAST(raw AS BIGINT)))) END AS txn_id,
       decode_error, "timestamp" AS ts
FROM decoded

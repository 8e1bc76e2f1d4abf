-- Backfill requests with a transaction id as framed records: zero magic byte,
-- schema id 101, the zigzag varint of the id's UTF-8 length, then its bytes.
WITH requests AS (
  SELECT DISTINCT batch_id, row_no, "key", txn_id FROM txn_backfill WHERE txn_id IS NOT NULL
), sized AS (
  SELECT *, 2 * octet_length(encode(txn_id)) AS z FROM requests
), varint AS (
  SELECT *,
         CASE WHEN z < 128 THEN printf('%02X', z)
              WHEN z < 16384 THEN printf('%02X%02X', z % 128 + 128, z // 128)
              WHEN z < 2097152 THEN printf('%02X%02X%02X', z % 128 + 128, (z // 128) % 128 + 128, z // 16384)
              ELSE printf('%02X%02X%02X%02X', z % 128 + 128, (z // 128) % 128 + 128, (z // 16384) % 128 + 128,
                          z // 2097152)
         END AS length_hex
  FROM sized
)
SELECT batch_id, row_no, encode("key") AS out_key,
       unhex('0000000065' || length_hex || hex(encode(txn_id))) AS out_value
FROM varint

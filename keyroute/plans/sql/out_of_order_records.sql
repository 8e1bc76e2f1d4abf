-- Records created before the latest create time seen earlier in their partition.
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM txn_records
), scanned AS (
  SELECT "partition" AS src_partition, "offset" AS src_offset, "timestamp" AS ts,
         max("timestamp") OVER (
           PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS max_prior_ts
  FROM recs
)
SELECT src_partition, src_offset, ts, max_prior_ts,
       (epoch_us(max_prior_ts) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM scanned
WHERE ts < max_prior_ts

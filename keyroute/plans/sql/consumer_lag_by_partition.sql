-- Latest commit per group and partition against the distinct records after it.
WITH ranked AS (
  SELECT group_id, "partition", committed_offset,
         row_number() OVER (
           PARTITION BY group_id, "partition" ORDER BY committed_at DESC, commit_id DESC
         ) AS rn
  FROM group_offsets
  WHERE topic = 'transaction-topic'
), latest AS (
  SELECT group_id, "partition", committed_offset FROM ranked WHERE rn = 1
), recs AS (
  SELECT DISTINCT "partition", "offset" FROM txn_records
), ends AS (
  SELECT "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY "partition"
)
SELECT l.group_id, l."partition", l.committed_offset, e.end_offset,
       (SELECT count(*) FROM recs r
        WHERE r."partition" = l."partition" AND r."offset" >= l.committed_offset) AS lag_records,
       CASE WHEN e.end_offset IS NULL THEN NULL
            ELSE greatest(e.end_offset - l.committed_offset, 0) END AS offset_lag
FROM latest l LEFT JOIN ends e ON e."partition" = l."partition"

WITH present AS (
    SELECT DISTINCT topic, "partition" AS src_partition, "offset" AS o FROM txn_records
    UNION
    SELECT DISTINCT topic, "partition", "offset" FROM sink_records
),
steps AS (
    SELECT topic, src_partition, o, LAG(o) OVER (PARTITION BY topic, src_partition ORDER BY o) AS prior FROM present
)
SELECT topic, src_partition, prior + 1 AS first_missing, o - 1 AS last_missing, o - prior - 1 AS missing
FROM steps
WHERE o > prior + 1

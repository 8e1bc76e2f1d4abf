-- Commits whose offset is below that of the commit just before them.
WITH ordered AS (
  SELECT commit_id, group_id, topic, "partition", committed_offset, committed_at,
         lag(committed_offset) OVER (
           PARTITION BY group_id, topic, "partition" ORDER BY committed_at, commit_id
         ) AS previous_offset
  FROM group_offsets
)
SELECT commit_id, group_id, topic, "partition", previous_offset, committed_offset, committed_at
FROM ordered
WHERE committed_offset < previous_offset

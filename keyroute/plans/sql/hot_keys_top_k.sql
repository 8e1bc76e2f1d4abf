-- The ten keys with most distinct records and their share of all distinct records.
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "key" FROM txn_records
), per_key AS (
  SELECT "key", count(*) AS records FROM recs WHERE "key" IS NOT NULL GROUP BY "key"
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY records DESC, "key") AS INTEGER) AS rank,
         "key", records, records / (SELECT count(*) FROM recs) AS share
  FROM per_key
  ORDER BY records DESC, "key"
  LIMIT 10
)
SELECT rank, "key", decode("key") AS key_text, records, share FROM top

-- Distinct backfill requests without a transaction id.
SELECT DISTINCT batch_id, row_no, "key", 'missing_txn_id' AS reason
FROM txn_backfill
WHERE txn_id IS NULL

-- The raw transactions with the whole change feed applied.
SELECT * FROM raw_transactions ANTI JOIN transaction_updates USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, updated_at, is_deleted)
FROM transaction_updates
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) = 1 AND NOT is_deleted

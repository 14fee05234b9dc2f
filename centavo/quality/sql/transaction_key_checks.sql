-- The checks that the transactions of every layer share. No layer changes these columns.
SELECT 'not_null' AS check_name, *
FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(['transaction_id', 'user_id', 'product_amount', 'transaction_date']))
        FROM raw_transactions
    ) ON * INTO NAME column_name VALUE unexpected_count
)
UNION ALL
SELECT 'unique', 'transaction_id', count(transaction_id)
FROM (SELECT transaction_id FROM raw_transactions QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1)

WITH charges AS (
    SELECT DISTINCT transaction_id, user_id, merchant_name, product_amount, transaction_date
    FROM silver_transactions
    WHERE status = 'PAID' AND product_amount > 0 AND transaction_id IS NOT NULL AND user_id IS NOT NULL
      AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT *, lag(transaction_id) OVER w AS previous_transaction_id,
       (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER w)) / 1e6 AS gap_seconds
FROM charges
WINDOW w AS (PARTITION BY user_id, merchant_name, product_amount ORDER BY transaction_date, transaction_id)
QUALIFY previous_transaction_id <> transaction_id AND gap_seconds <= 120

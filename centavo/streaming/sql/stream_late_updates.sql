WITH delays AS (
    SELECT DISTINCT update_id, transaction_date::DATE AS transaction_day, product_amount,
           updated_at::DATE - transaction_date::DATE AS delay
    FROM transaction_updates
    WHERE NOT is_deleted AND transaction_date IS NOT NULL
)
SELECT transaction_day, count(*) AS updates, count(*) FILTER (delay > 3) AS late_updates,
       coalesce(sum(product_amount) FILTER (delay > 3), 0)::DECIMAL(28,2) AS late_amount,
       max(delay)::INTEGER AS max_delay_days
FROM delays
GROUP BY transaction_day

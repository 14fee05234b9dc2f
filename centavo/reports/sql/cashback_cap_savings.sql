WITH claims AS (
    SELECT month_start, product_category, paid_back,
           least(paid_back, greatest(0, 20 + paid_back - sum(paid_back) OVER (
               PARTITION BY user_id, month_start
               ORDER BY transaction_date, transaction_id NULLS LAST, product_category NULLS LAST, paid_back
               ROWS UNBOUNDED PRECEDING))) AS granted
    FROM payments
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL AND paid_back > 0
)
SELECT month_start, product_category, sum(paid_back)::DECIMAL(28,2) AS cashback,
       sum(granted)::DECIMAL(28,2) AS granted_cashback, sum(paid_back - granted)::DECIMAL(28,2) AS saving,
       count(*) FILTER (granted < paid_back) AS reduced_transactions
FROM claims
GROUP BY ALL

WITH attempts AS (
    SELECT * FROM silver_transactions
    WHERE product_amount > 0 AND user_id IS NOT NULL AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL
), failures AS (
    SELECT f.payment_method, f.product_amount,
           CASE WHEN p.transaction_date <= f.transaction_date + INTERVAL 24 HOUR
                THEN epoch_us(p.transaction_date) - epoch_us(f.transaction_date) END AS wait
    FROM (SELECT * FROM attempts WHERE status = 'FAILED') f
    ASOF LEFT JOIN (SELECT * FROM attempts WHERE status = 'PAID') p
      ON f.user_id = p.user_id AND f.merchant_name = p.merchant_name AND f.product_amount = p.product_amount
     AND f.transaction_date < p.transaction_date
)
SELECT payment_method, count(*) AS failed_transactions, count(wait) AS recovered_transactions,
       count(wait) / count(*) AS recovery_rate, sum(if(wait IS NULL, product_amount, 0))::DECIMAL(28,2) AS lost_tpv,
       avg(wait) / 1e6 AS mean_wait_seconds
FROM failures
GROUP BY payment_method

WITH main_categories AS (
    SELECT merchant_name, product_category AS main_category
    FROM payments
    WHERE product_category IS NOT NULL
    GROUP BY merchant_name, product_category
    QUALIFY row_number() OVER (PARTITION BY merchant_name ORDER BY count(*) DESC, product_category) = 1
)
SELECT merchant_name, main_category, count(*) AS total_transactions, sum(amount)::DECIMAL(28,2) AS tpv_lifetime,
       sum(paid_back)::DECIMAL(28,2) AS total_cashback, sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue,
       min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
       count(DISTINCT user_id) AS customers
FROM payments LEFT JOIN main_categories USING (merchant_name)
WHERE merchant_name IS NOT NULL
GROUP BY ALL

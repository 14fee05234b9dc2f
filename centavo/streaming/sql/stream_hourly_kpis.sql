SELECT date_trunc('hour', transaction_date) AS hour_start, product_category, count(*) AS transactions,
       sum(amount)::DECIMAL(28,2) AS tpv, sum(fee)::DECIMAL(28,2) AS interchange,
       sum(paid_back)::DECIMAL(28,2) AS cashback, sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue,
       count(*) FILTER (transaction_fee < payments.cashback) AS negative_transactions
FROM payments
WHERE transaction_date IS NOT NULL
GROUP BY ALL

SELECT product_category, payment_method, count(*) AS transactions, count(is_fraud) AS reviewed_transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions, fraud_transactions / nullif(count(is_fraud), 0) AS fraud_rate,
       sum(if(is_fraud, amount, 0))::DECIMAL(28,2) AS fraud_tpv,
       sum(if(is_fraud, paid_back, 0))::DECIMAL(28,2) AS fraud_cashback
FROM payments LEFT JOIN fraud_verdicts USING (transaction_id)
GROUP BY product_category, payment_method

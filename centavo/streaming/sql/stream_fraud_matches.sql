SELECT review_id, transaction_id, user_id, transaction_date, reviewed_at, product_amount, cashback
FROM raw_transactions JOIN fraud_reviews USING (transaction_id)
WHERE is_fraud AND reviewed_at BETWEEN transaction_date AND transaction_date + INTERVAL 168 HOUR

SELECT user_id,
       coalesce(sum(product_amount), 0)::DECIMAL(28,2) AS tpv_lifetime,
       coalesce(sum(cashback), 0)::DECIMAL(28,2) AS total_cashback,
       coalesce(sum(loyalty_points), 0)::BIGINT AS total_loyalty_points,
       tpv_lifetime::DOUBLE / count(*) AS ticket_medio,
       count(*) AS total_transactions,
       min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
FROM raw_transactions
GROUP BY user_id

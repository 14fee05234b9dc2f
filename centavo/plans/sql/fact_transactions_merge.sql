SELECT transaction_id, user_id, transaction_date, upper(product_category) AS product_category,
       upper(product_name) AS product_name, upper(merchant_name) AS merchant_name,
       upper(payment_method) AS payment_method, product_amount, transaction_fee, cashback, loyalty_points,
       (transaction_fee - cashback)::DECIMAL(18,2) AS net_revenue,
       CASE WHEN transaction_fee > 0 THEN 0.0001 * sign(cashback)
            * (((abs(cashback) * 100)::HUGEINT * 20000 // (transaction_fee * 100)::HUGEINT + 1) // 2)::BIGINT
       END::DECIMAL(18,4) AS cashback_fee_ratio,
       CASE WHEN product_amount > 0 THEN 0.0001 * sign(cashback)
            * (((abs(cashback) * 100)::HUGEINT * 20000 // (product_amount * 100)::HUGEINT + 1) // 2)::BIGINT
       END::DECIMAL(18,4) AS cashback_tpv_ratio
FROM corrected_transactions

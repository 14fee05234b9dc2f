SELECT transaction_id, user_id, transaction_date, date_trunc('month', transaction_date)::DATE AS month_start,
       product_category, merchant_name, payment_method, product_amount, transaction_fee, cashback, loyalty_points,
       net_revenue, gender, faixa_etaria, income_range, state, activation_date
FROM gold_fact_transactions LEFT JOIN user_profiles USING (user_id)

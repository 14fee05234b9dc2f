-- The silver transactions with what most reports need: day, month, amounts with null as 0, and the active payer.
SELECT *, transaction_date::DATE AS day, date_trunc('month', transaction_date)::DATE AS month_start,
       coalesce(product_amount, 0) AS amount, coalesce(transaction_fee, 0) AS fee, coalesce(cashback, 0) AS paid_back,
       coalesce(loyalty_points, 0) AS earned, CASE WHEN product_amount > 0 THEN user_id END AS buyer
FROM silver_transactions

SELECT transaction_id, user_id, transaction_date, upper(product_category) AS product_category,
       upper(product_name) AS product_name, upper(merchant_name) AS merchant_name,
       upper(payment_method) AS payment_method, product_amount, transaction_fee, cashback, loyalty_points,
       upper(status) AS status, update_id, updated_at
FROM transaction_updates
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) = 1 AND NOT is_deleted

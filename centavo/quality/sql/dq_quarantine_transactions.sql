SELECT transaction_id, user_id, transaction_date, product_amount, status,
       concat_ws(',',
           CASE WHEN transaction_id IS NULL THEN 'id_null' END,
           CASE WHEN count(transaction_id) OVER (PARTITION BY transaction_id) > 1 THEN 'id_repeated' END,
           CASE WHEN user_id IS NULL THEN 'user_null' END,
           CASE WHEN product_amount IS NULL THEN 'amount_null' END,
           CASE WHEN transaction_date IS NULL THEN 'date_null' END,
           CASE WHEN status NOT IN ('PAID', 'FAILED', 'PENDING') THEN 'status_unknown' END) AS reasons
FROM silver_transactions
QUALIFY reasons <> ''

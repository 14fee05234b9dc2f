SELECT * REPLACE (upper(product_category) AS product_category, upper(product_name) AS product_name,
                  upper(merchant_name) AS merchant_name, upper(payment_method) AS payment_method,
                  upper(status) AS status)
FROM raw_transactions

WITH ranked AS (
    SELECT transaction_id, user_id, product_category, product_amount,
           row_number() OVER (PARTITION BY product_category ORDER BY product_amount) AS place,
           count(*) OVER (PARTITION BY product_category) AS n
    FROM silver_transactions WHERE product_amount > 0
)
SELECT transaction_id, user_id, product_category, product_amount,
       max(product_amount) FILTER (place = ceil(n / 4)) OVER (PARTITION BY product_category) AS lower_quartile,
       max(product_amount) FILTER (place = ceil(3 * n / 4)) OVER (PARTITION BY product_category) AS upper_quartile
FROM ranked
QUALIFY product_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)

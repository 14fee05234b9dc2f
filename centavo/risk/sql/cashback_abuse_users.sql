WITH totals AS (
    SELECT user_id, count(*) AS transactions,
           count(*) FILTER (transaction_fee < payments.cashback) AS negative_transactions,
           sum(fee)::DECIMAL(28,2) AS interchange, sum(paid_back)::DECIMAL(28,2) AS cashback,
           sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue
    FROM payments GROUP BY user_id
    HAVING count(*) >= 10 AND sum(paid_back) > 0 AND sum(paid_back) > 2 * sum(fee)
), favourites AS (
    SELECT user_id, product_category AS top_category, sum(paid_back)::DECIMAL(28,2) AS top_category_cashback
    FROM payments GROUP BY user_id, product_category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(paid_back) DESC, product_category NULLS LAST) = 1
)
SELECT * FROM totals JOIN favourites USING (user_id)

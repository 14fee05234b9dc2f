SELECT grouping(product_category, payment_method, income_range)::INTEGER AS rolled_up,
       product_category, payment_method, income_range, count(*) AS transactions, sum(amount)::DECIMAL(28,2) AS tpv,
       sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue, count(DISTINCT buyer) AS active_users
FROM payments LEFT JOIN user_profiles USING (user_id)
GROUP BY CUBE (product_category, payment_method, income_range)
HAVING count(*) > 0

WITH losing AS (
    SELECT product_category, merchant_name, count(*) AS transactions, sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue
    FROM payments WHERE merchant_name IS NOT NULL GROUP BY ALL HAVING net_revenue < 0
)
SELECT product_category, merchant_name,
       row_number() OVER (PARTITION BY product_category ORDER BY net_revenue, merchant_name)::INTEGER AS loss_rank,
       transactions, net_revenue, net_revenue / sum(net_revenue) OVER (PARTITION BY product_category) AS loss_share
FROM losing
QUALIFY loss_rank <= 10

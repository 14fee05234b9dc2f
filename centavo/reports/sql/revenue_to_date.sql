WITH days AS (
    SELECT product_category, day AS revenue_date, sum(fee)::DECIMAL(28,2) AS interchange,
           sum(paid_back)::DECIMAL(28,2) AS cashback, sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue
    FROM payments WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *,
       sum(net_revenue) OVER (PARTITION BY product_category, year(revenue_date), month(revenue_date)
                              ORDER BY revenue_date)::DECIMAL(28,2) AS net_revenue_mtd,
       sum(net_revenue) OVER (PARTITION BY product_category, year(revenue_date)
                              ORDER BY revenue_date)::DECIMAL(28,2) AS net_revenue_ytd
FROM days

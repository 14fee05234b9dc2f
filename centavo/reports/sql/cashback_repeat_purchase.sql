WITH bought AS (SELECT * FROM payments WHERE buyer IS NOT NULL AND merchant_name IS NOT NULL AND day IS NOT NULL),
visits AS (SELECT DISTINCT buyer, merchant_name, day FROM bought),
judged AS (
    SELECT *,
           CASE WHEN paid_back <= 0 THEN 'none' WHEN paid_back * 50 <= amount THEN 'low'
                WHEN paid_back * 20 <= amount THEN 'medium' ELSE 'high' END AS cashback_band,
           EXISTS (SELECT 1 FROM visits v WHERE v.buyer = b.buyer AND v.merchant_name = b.merchant_name
                                            AND v.day BETWEEN b.day + 1 AND b.day + 30) AS followed
    FROM bought b
)
SELECT product_category, cashback_band, count(*) AS purchases, count(*) FILTER (followed) AS followed_purchases,
       followed_purchases / purchases AS repeat_rate, sum(paid_back)::DECIMAL(28,2) AS cashback,
       sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue
FROM judged
GROUP BY product_category, cashback_band

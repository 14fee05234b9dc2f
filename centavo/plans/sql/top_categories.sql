SELECT product_category, count(*) AS transactions
FROM silver_transactions
GROUP BY ALL
ORDER BY transactions DESC, product_category NULLS LAST
LIMIT 20

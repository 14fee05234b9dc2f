SELECT product_category, count(*) AS transactions,
       row_number() OVER (ORDER BY count(*) DESC, product_category NULLS LAST) AS category_rank
FROM silver_transactions
GROUP BY product_category

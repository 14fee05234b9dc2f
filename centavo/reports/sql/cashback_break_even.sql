-- Each category's cap, in basis points, is found by halving its range and pricing every purchase anew.
WITH RECURSIVE bought AS (
    SELECT product_category, amount, fee, paid_back FROM payments WHERE amount > 0
), ranges (category, low, high) AS (
    SELECT product_category, 0, 10000 FROM bought GROUP BY product_category HAVING sum(paid_back) > sum(fee)
    UNION ALL
    SELECT category, if(affordable, middle, low), if(affordable, high, middle - 1)
    FROM (
        SELECT category, low, high, middle,
               sum(least(paid_back::DECIMAL(28,2) * 10000, amount::DECIMAL(28,2) * middle)) <= sum(fee) * 10000
                   AS affordable
        FROM (SELECT *, (low + high + 1) // 2 AS middle FROM ranges WHERE low < high)
        JOIN bought ON category IS NOT DISTINCT FROM product_category
        GROUP BY category, low, high, middle
    )
)
SELECT product_category, count(*) AS purchases, sum(fee)::DECIMAL(28,2) AS interchange,
       sum(paid_back)::DECIMAL(28,2) AS cashback, max(low) / 10000 AS break_even_rate,
       count(*) FILTER (paid_back * 10000 > amount * low) AS capped_purchases,
       sum(greatest(paid_back * 10000 - amount * low, 0)) / 10000 AS saving
FROM bought LEFT JOIN (SELECT * FROM ranges WHERE low = high) ON category IS NOT DISTINCT FROM product_category
GROUP BY product_category

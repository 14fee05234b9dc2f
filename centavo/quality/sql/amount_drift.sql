WITH months AS (
    SELECT product_category, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS n,
           [count(*) FILTER (product_amount <= 0),
            count(*) FILTER (product_amount > 0 AND product_amount <= 10),
            count(*) FILTER (product_amount > 10 AND product_amount <= 25),
            count(*) FILTER (product_amount > 25 AND product_amount <= 50),
            count(*) FILTER (product_amount > 50 AND product_amount <= 100),
            count(*) FILTER (product_amount > 100 AND product_amount <= 500),
            count(*) FILTER (product_amount > 500)] AS bins
    FROM silver_transactions
    WHERE transaction_date IS NOT NULL AND product_amount IS NOT NULL
    GROUP BY 1, 2
), shares AS (
    SELECT a.product_category, a.month_start, a.n AS row_count, b.n AS previous_row_count,
           (unnest(a.bins) + 1) / (a.n + 7) AS p, (unnest(b.bins) + 1) / (b.n + 7) AS q
    FROM months a JOIN months b
      ON a.product_category IS NOT DISTINCT FROM b.product_category AND a.month_start = b.month_start + INTERVAL 1 MONTH
)
SELECT product_category, month_start, row_count, previous_row_count,
       sum((p - q) * ln(p / q)) AS stability_index, stability_index > 0.2 AS drifted
FROM shares
GROUP BY 1, 2, 3, 4

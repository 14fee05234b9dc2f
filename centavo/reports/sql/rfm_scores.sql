WITH buyers AS (
    SELECT user_id, (DATE '2025-08-24' - max(day))::INTEGER AS recency_days, count(*) AS frequency,
           sum(amount)::DECIMAL(28,2) AS monetary
    FROM payments WHERE buyer IS NOT NULL AND day <= DATE '2025-08-24' GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers

WITH marked AS (
    SELECT *, transaction_date > lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date)
                                 + INTERVAL 30 MINUTE AS is_new
    FROM payments WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY transaction_date) AS session FROM marked
)
SELECT user_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end, count(*) AS transactions,
       sum(amount)::DECIMAL(28,2) AS tpv, sum(paid_back)::DECIMAL(28,2) AS cashback
FROM numbered
GROUP BY user_id, session

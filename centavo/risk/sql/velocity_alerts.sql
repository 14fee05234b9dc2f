WITH bursts AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id ORDER BY transaction_date RANGE INTERVAL 600 SECOND PRECEDING) AS burst
    FROM (SELECT DISTINCT transaction_id, user_id, transaction_date FROM raw_transactions)
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT user_id, transaction_date::DATE AS alert_date, count(*) AS flagged_transactions, max(burst) AS peak_burst,
       min(transaction_date) AS first_flagged_at
FROM bursts
WHERE burst >= 5
GROUP BY ALL

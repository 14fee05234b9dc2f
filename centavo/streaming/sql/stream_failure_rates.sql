WITH windowed AS (
    SELECT date_trunc('hour', transaction_date) - to_hours(unnest([0, 1, 2])) AS window_start, payment_method, status
    FROM silver_transactions
    WHERE transaction_date IS NOT NULL
)
SELECT window_start, payment_method, count(*) AS transactions,
       count(*) FILTER (status = 'FAILED') AS failed_transactions, failed_transactions / transactions AS failure_rate,
       failed_transactions >= 3 AND 2 * failed_transactions > transactions AS alert
FROM windowed
GROUP BY window_start, payment_method

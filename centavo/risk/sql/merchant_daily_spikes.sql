WITH days AS (
    SELECT merchant_name, day AS spike_date, count(*) AS transactions, count(DISTINCT user_id) AS users,
           sum(paid_back)::DECIMAL(28,2) AS cashback, min(day) OVER (PARTITION BY merchant_name) AS first_day,
           coalesce(sum(count(*)) OVER (PARTITION BY merchant_name ORDER BY day
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS recent
    FROM payments WHERE merchant_name IS NOT NULL AND day IS NOT NULL GROUP BY merchant_name, day
)
SELECT merchant_name, spike_date, transactions, recent / 28 AS baseline, users, cashback
FROM days
WHERE transactions >= 10 AND transactions * 28 > 5 * recent AND spike_date - first_day >= 28

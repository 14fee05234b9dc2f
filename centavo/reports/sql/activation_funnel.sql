WITH waits AS (
    SELECT activation_date,
           (SELECT min(day) FROM payments WHERE buyer = u.user_id AND day >= activation_date) - activation_date AS wait
    FROM user_profiles u
    WHERE activation_date IS NOT NULL
)
SELECT date_trunc('month', activation_date)::DATE AS cohort_month, count(*) AS users, count(wait) AS buyers,
       count(*) FILTER (wait <= 7) AS within_7_days, count(*) FILTER (wait <= 30) AS within_30_days,
       median(wait)::DOUBLE AS median_wait_days
FROM waits
GROUP BY ALL

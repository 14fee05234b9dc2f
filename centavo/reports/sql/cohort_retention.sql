WITH members AS (
    SELECT user_id, date_trunc('month', activation_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM user_profiles
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_users,
       count(DISTINCT buyer) AS active_users, active_users / cohort_users AS retention,
       sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue,
       sum(sum(fee - paid_back)) OVER (PARTITION BY cohort_month ORDER BY month_start) / cohort_users
           AS cumulative_net_per_user
FROM payments JOIN members USING (user_id)
WHERE month_start >= cohort_month
GROUP BY cohort_month, month_start, cohort_users

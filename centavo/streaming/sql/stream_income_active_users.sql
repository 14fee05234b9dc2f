SELECT day AS activity_date, income_range, count(*) AS transactions, sum(amount)::DECIMAL(28,2) AS tpv,
       count(DISTINCT buyer) AS active_users
FROM payments LEFT JOIN user_profiles USING (user_id)
WHERE day IS NOT NULL
GROUP BY ALL

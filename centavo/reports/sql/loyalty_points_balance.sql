SELECT user_id, day AS statement_date, sum(earned)::BIGINT AS points,
       sum(sum(earned)) OVER (PARTITION BY user_id ORDER BY day)::BIGINT AS balance,
       sum(sum(earned)) OVER (PARTITION BY user_id ORDER BY day RANGE INTERVAL 364 DAY PRECEDING)::BIGINT AS points_365d
FROM payments
WHERE user_id IS NOT NULL AND day IS NOT NULL
GROUP BY user_id, day

WITH active AS (
    SELECT month_start AS month, month_start = min(month_start) OVER (PARTITION BY buyer) AS is_first, buyer
    FROM payments WHERE buyer IS NOT NULL AND month_start IS NOT NULL GROUP BY month_start, buyer
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start FROM active
), moves AS (
    SELECT coalesce(this.month, earlier.month + INTERVAL 1 MONTH)::DATE AS month_start,
           CASE WHEN this.buyer IS NULL THEN 'lapsed' WHEN this.is_first THEN 'first'
                WHEN earlier.buyer IS NULL THEN 'returning' ELSE 'retained' END AS kind
    FROM active this
    FULL JOIN active earlier ON this.buyer = earlier.buyer AND this.month = earlier.month + INTERVAL 1 MONTH
)
SELECT month_start, count(*) FILTER (kind <> 'lapsed') AS active_users,
       count(*) FILTER (kind = 'first') AS first_time_users, count(*) FILTER (kind = 'retained') AS retained_users,
       count(*) FILTER (kind = 'returning') AS returning_users, count(*) FILTER (kind = 'lapsed') AS lapsed_users
FROM months LEFT JOIN moves USING (month_start)
GROUP BY month_start

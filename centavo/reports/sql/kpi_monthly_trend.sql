WITH months AS (
    SELECT month_start, count(*) AS transactions, sum(amount)::DECIMAL(28,2) AS tpv,
           sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue, count(DISTINCT buyer) AS active_users,
           sum(amount) / nullif(count(DISTINCT user_id), 0) AS ticket_per_user
    FROM payments WHERE month_start IS NOT NULL GROUP BY month_start
)
SELECT this.*, (this.tpv - m.tpv) / nullif(m.tpv, 0) AS tpv_growth_month,
       (this.tpv - y.tpv) / nullif(y.tpv, 0) AS tpv_growth_year
FROM months this
LEFT JOIN months m ON m.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month_start = this.month_start - INTERVAL 12 MONTH

WITH months AS (
    SELECT product_category, month_start, sum(amount) AS t, sum(fee) AS f, sum(paid_back) AS c
    FROM payments GROUP BY ALL HAVING sum(amount) > 0
)
SELECT a.product_category, a.month_start, (a.f - a.c)::DECIMAL(28,2) AS net_revenue,
       ((a.f - a.c) - (b.f - b.c))::DECIMAL(28,2) AS net_change,
       (a.t - b.t) * (b.f - b.c) / b.t AS volume_effect,
       (a.f * b.t - b.f * a.t) / b.t AS fee_effect,
       (b.c * a.t - a.c * b.t) / b.t AS cashback_effect
FROM months a JOIN months b
  ON a.product_category IS NOT DISTINCT FROM b.product_category AND a.month_start = b.month_start + INTERVAL 1 MONTH

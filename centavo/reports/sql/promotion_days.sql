WITH days AS (
    SELECT day, count(*) AS n, sum(amount) AS tpv, sum(paid_back) AS paid, sum(fee - paid_back) AS net
    FROM payments WHERE amount > 0 AND day IS NOT NULL GROUP BY day
)
SELECT today.day AS promotion_date, today.n AS purchases,
       today.paid / today.tpv AS cashback_rate, sum(usual.paid) / sum(usual.tpv) AS usual_cashback_rate,
       sum(today.n - usual.n) / count(*) AS extra_purchases, sum(today.tpv - usual.tpv) / count(*) AS extra_tpv,
       sum(today.paid - usual.paid) / count(*) AS extra_cashback,
       sum(today.net - usual.net) / count(*) AS extra_net_revenue
FROM days AS today JOIN days AS usual ON today.day - usual.day IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY today.day, today.n, today.tpv, today.paid
HAVING count(*) >= 4
   AND today.n * count(*) >= 1.5 * sum(usual.n)
   AND today.paid * sum(usual.tpv) > 1.25 * sum(usual.paid) * today.tpv

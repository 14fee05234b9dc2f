WITH payers AS (
    SELECT sum(amount) AS volume, sum(paid_back) AS paid, sum(fee - paid_back) AS net,
           (10 * (row_number() OVER (ORDER BY sum(amount) DESC, user_id) - 1) // count(*) OVER () + 1)::INTEGER
               AS decile
    FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT decile, count(*) AS users, sum(volume)::DECIMAL(28,2) AS tpv, sum(paid)::DECIMAL(28,2) AS cashback,
       sum(net)::DECIMAL(28,2) AS net_revenue, min(volume)::DECIMAL(28,2) AS min_user_tpv,
       sum(sum(volume)) OVER (ORDER BY decile) / nullif(sum(sum(volume)) OVER (), 0) AS cumulative_tpv_share
FROM payers
GROUP BY decile

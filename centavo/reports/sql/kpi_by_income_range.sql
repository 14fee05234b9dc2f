SELECT income_range, count(*) AS transactions, sum(amount)::DECIMAL(28,2) AS tpv,
       sum(fee)::DECIMAL(28,2) AS interchange, sum(paid_back)::DECIMAL(28,2) AS cashback,
       sum(earned)::BIGINT AS loyalty_points, sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue,
       sum(paid_back) / nullif(sum(fee), 0) AS cashback_fee_ratio,
       sum(paid_back) / nullif(sum(amount), 0) AS cashback_tpv_ratio,
       count(*) FILTER (transaction_fee < payments.cashback) / nullif(count(transaction_id), 0) AS negative_share
FROM payments LEFT JOIN user_profiles USING (user_id)
GROUP BY income_range

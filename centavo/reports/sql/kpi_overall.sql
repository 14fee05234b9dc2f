SELECT coalesce(sum(amount), 0)::DECIMAL(28,2) AS tpv, coalesce(sum(fee), 0)::DECIMAL(28,2) AS interchange,
       coalesce(sum(paid_back), 0)::DECIMAL(28,2) AS cashback, coalesce(sum(earned), 0)::BIGINT AS loyalty_points,
       coalesce(sum(fee - paid_back), 0)::DECIMAL(28,2) AS net_revenue,
       sum(paid_back) / nullif(sum(fee), 0) AS cashback_fee_ratio,
       sum(paid_back) / nullif(sum(amount), 0) AS cashback_tpv_ratio,
       count(*) FILTER (transaction_fee < payments.cashback) / nullif(count(transaction_id), 0) AS negative_share,
       count(DISTINCT buyer) AS active_users, sum(amount) / nullif(count(DISTINCT user_id), 0) AS ticket_per_user
FROM payments

SELECT month_start, payment_method, count(*) AS transactions,
       sum(if(status = 'PAID', amount, 0))::DECIMAL(28,2) AS paid_tpv,
       sum(if(status = 'FAILED', amount, 0))::DECIMAL(28,2) AS failed_tpv,
       sum(if(status = 'PENDING', amount, 0))::DECIMAL(28,2) AS pending_tpv,
       sum(if(status IN ('PAID', 'FAILED', 'PENDING'), 0, amount))::DECIMAL(28,2) AS other_tpv,
       count(*) FILTER (status = 'PAID') / count(*) AS paid_share,
       sum(if(status = 'PAID', fee, 0)) / nullif(paid_tpv, 0) AS take_rate,
       sum(if(status = 'PAID', 0, paid_back))::DECIMAL(28,2) AS unpaid_cashback
FROM payments
GROUP BY month_start, payment_method

SELECT CASE grouping(macro_region, uf) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END AS geo_level,
       macro_region, uf, count(*) AS transactions, coalesce(sum(amount), 0)::DECIMAL(28,2) AS tpv,
       coalesce(sum(fee - paid_back), 0)::DECIMAL(28,2) AS net_revenue, count(DISTINCT buyer) AS active_users
FROM payments LEFT JOIN user_profiles USING (user_id) LEFT JOIN state_regions ON state = uf
GROUP BY ROLLUP (macro_region, uf)

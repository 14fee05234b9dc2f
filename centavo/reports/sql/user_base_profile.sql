WITH described AS (
    SELECT unnest(['gender', 'faixa_etaria', 'marital_status', 'occupation', 'income_range', 'state', 'device'])
               AS attribute_name,
           unnest([gender, faixa_etaria, marital_status, occupation, income_range, state, device]) AS attribute_value,
           total_transactions, tpv_lifetime, total_cashback
    FROM user_profiles LEFT JOIN gold_user_metrics USING (user_id)
)
SELECT attribute_name, attribute_value, count(*) AS users,
       count(*) / (SELECT count(*) FROM user_profiles) AS user_share,
       count(total_transactions) AS buyers, coalesce(sum(tpv_lifetime), 0)::DECIMAL(28,2) AS tpv,
       coalesce(sum(total_cashback), 0)::DECIMAL(28,2) AS cashback, tpv / nullif(buyers, 0) AS tpv_per_buyer
FROM described
GROUP BY attribute_name, attribute_value

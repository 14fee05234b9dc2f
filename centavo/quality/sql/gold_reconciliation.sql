WITH matched AS (
    SELECT user_id, coalesce(product_amount, 0) AS amount,
           (SELECT count(*) FROM raw_users WHERE id_usuario = user_id) AS matches
    FROM raw_transactions
)
SELECT CASE WHEN user_id IS NULL THEN 'no_user_id' WHEN matches = 0 THEN 'unknown_user'
            WHEN matches = 1 THEN 'single_user' ELSE 'repeated_user' END AS user_match,
       count(DISTINCT user_id) AS user_ids, count(*) AS fact_rows, sum(amount)::DECIMAL(28,2) AS fact_tpv,
       sum(matches)::BIGINT AS dim_transactions, sum(amount * matches)::DECIMAL(28,2) AS dim_tpv,
       (dim_tpv - fact_tpv)::DECIMAL(28,2) AS tpv_gap
FROM matched
GROUP BY user_match

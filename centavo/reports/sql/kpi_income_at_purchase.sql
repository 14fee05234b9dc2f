WITH changes AS (
    SELECT id_usuario, updated_at, CASE WHEN NOT is_deleted THEN upper(faixa_renda) END AS new_range
    FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY id_usuario, updated_at ORDER BY update_id DESC) = 1
), priced AS (
    SELECT month_start, CASE WHEN updated_at IS NULL THEN income_range ELSE new_range END AS income_range,
           amount, fee, paid_back
    FROM (SELECT * FROM payments WHERE transaction_date IS NOT NULL)
    LEFT JOIN user_profiles USING (user_id)
    ASOF LEFT JOIN changes ON user_id = id_usuario AND transaction_date >= updated_at
)
SELECT month_start, income_range, count(*) AS transactions, sum(amount)::DECIMAL(28,2) AS tpv,
       sum(paid_back)::DECIMAL(28,2) AS cashback, sum(fee - paid_back)::DECIMAL(28,2) AS net_revenue
FROM priced
GROUP BY ALL

WITH user_nulls AS (
    SELECT count(*) - count(COLUMNS([
               'user_id', 'email', 'activation_date', 'faixa_etaria', 'first_transaction_date', 'last_transaction_date',
               'tpv_lifetime', 'total_cashback', 'total_loyalty_points', 'ticket_medio', 'total_transactions'
           ])),
           0::BIGINT AS _gold_processing_timestamp
    FROM gold_dim_users
), user_ranges AS (
    SELECT count(CASE WHEN COLUMNS([
        'tpv_lifetime', 'total_cashback', 'total_loyalty_points', 'ticket_medio', 'total_transactions'
    ]) < 0 THEN 1 END)
    FROM gold_dim_users
), fact_nulls AS (
    SELECT count(*) - count(net_revenue) AS net_revenue, 0::BIGINT AS _gold_processing_timestamp
    FROM gold_fact_transactions
), fact_ranges AS (
    SELECT count(*) FILTER (cashback_fee_ratio NOT BETWEEN 0 AND 1) AS cashback_fee_ratio,
           count(*) FILTER (cashback_tpv_ratio NOT BETWEEN 0 AND 1) AS cashback_tpv_ratio
    FROM gold_fact_transactions
), counts (table_name, check_name, column_name, unexpected_count) AS (
    SELECT 'gold.dim_users', 'not_null', * FROM (UNPIVOT user_nulls ON *)
    UNION ALL
    SELECT 'gold.dim_users', 'between', * FROM (UNPIVOT user_ranges ON *)
    UNION ALL
    SELECT 'gold.dim_users', 'unique', 'user_id', count(user_id)
    FROM (SELECT user_id FROM gold_dim_users QUALIFY count(*) OVER (PARTITION BY user_id) > 1)
    UNION ALL
    SELECT 'gold.dim_users', 'in_set', 'faixa_etaria', count(*)
    FROM gold_dim_users WHERE faixa_etaria NOT IN ('MENOR_18', '18-25', '26-35', '36-45', '46-60', '60+')
    UNION ALL
    SELECT 'gold.dim_users', 'pair_at_least', 'last_transaction_date', count(*)
    FROM gold_dim_users WHERE last_transaction_date < first_transaction_date
    UNION ALL
    SELECT 'gold.fact_transactions', * FROM transaction_key_checks
    UNION ALL
    SELECT 'gold.fact_transactions', 'not_null', * FROM (UNPIVOT fact_nulls ON *)
    UNION ALL
    SELECT 'gold.fact_transactions', 'between', * FROM (UNPIVOT fact_ranges ON *)
)
SELECT table_name, check_name, column_name, unexpected_count = 0 AS success, unexpected_count FROM counts

WITH user_nulls AS (
    SELECT count(*) - count(COLUMNS([
        'user_id', 'email', 'phone', 'name', 'faixa_etaria', 'gender', 'state', 'occupation', 'income_range'
    ]))
    FROM silver_users
), user_values AS (
    SELECT count(*) FILTER (faixa_etaria NOT IN ('MENOR_18', '18-25', '26-35', '36-45', '46-60', '60+'))
               AS faixa_etaria,
           count(*) FILTER (gender NOT IN ('MASCULINO', 'FEMININO', 'OUTRO')) AS gender,
           count(*) FILTER (state NOT IN (SELECT uf FROM state_regions)) AS state,
           count(*) FILTER (occupation NOT IN ('APOSENTADO', 'DESEMPREGADO', 'AUTÔNOMO', 'ESTUDANTE', 'EMPREGADO'))
               AS occupation,
           count(*) FILTER (income_range NOT IN ('ALTA', 'BAIXA', 'MÉDIA')) AS income_range
    FROM silver_users
), counts (table_name, check_name, column_name, unexpected_count) AS (
    SELECT 'silver.users', 'not_null', * FROM (UNPIVOT user_nulls ON *)
    UNION ALL
    SELECT 'silver.users', 'in_set', * FROM (UNPIVOT user_values ON *)
    UNION ALL
    SELECT 'silver.users', 'unique', 'user_id', count(user_id)
    FROM (SELECT user_id FROM silver_users QUALIFY count(*) OVER (PARTITION BY user_id) > 1)
    UNION ALL
    SELECT 'silver.transactions', * FROM transaction_key_checks
    UNION ALL
    SELECT 'silver.transactions', 'in_set', 'status', count(*)
    FROM silver_transactions WHERE status NOT IN ('PAID', 'FAILED', 'PENDING')
)
SELECT table_name, check_name, column_name, unexpected_count = 0 AS success, unexpected_count FROM counts

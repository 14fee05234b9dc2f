WITH observed (table_name, column_name, value, accepted) AS (
    SELECT 'silver.users', 'state', state, state IN (SELECT uf FROM state_regions) FROM silver_users
    UNION ALL
    SELECT 'silver.users', 'occupation', occupation,
           occupation IN ('APOSENTADO', 'DESEMPREGADO', 'AUTÔNOMO', 'ESTUDANTE', 'EMPREGADO')
    FROM silver_users
    UNION ALL
    SELECT 'silver.users', 'income_range', income_range, income_range IN ('ALTA', 'BAIXA', 'MÉDIA') FROM silver_users
    UNION ALL
    SELECT 'silver.transactions', 'status', status, status IN ('PAID', 'FAILED', 'PENDING') FROM silver_transactions
)
SELECT table_name, column_name, value AS unexpected_value, count(*) AS row_count, count(*) / filled AS share
FROM (SELECT *, count(value) OVER (PARTITION BY column_name) AS filled FROM observed)
WHERE NOT accepted
GROUP BY table_name, column_name, value, filled

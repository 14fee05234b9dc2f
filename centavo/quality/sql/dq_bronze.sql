WITH counts (table_name, check_name, column_name, unexpected_count) AS (
    SELECT 'bronze.users', 'not_null', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['id_usuario', 'email', 'nome'])) FROM raw_users) ON *)
    UNION ALL
    SELECT 'bronze.users', 'unique', 'id_usuario', count(id_usuario)
    FROM (SELECT id_usuario FROM raw_users QUALIFY count(*) OVER (PARTITION BY id_usuario) > 1)
    UNION ALL
    SELECT 'bronze.transactions', * FROM transaction_key_checks
    UNION ALL
    SELECT 'bronze.transactions', 'in_set', 'status', count(*)
    FROM raw_transactions WHERE status NOT IN ('paid', 'failed', 'pending')
)
SELECT table_name, check_name, column_name, unexpected_count = 0 AS success, unexpected_count FROM counts

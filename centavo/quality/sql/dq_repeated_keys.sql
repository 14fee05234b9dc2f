WITH records AS (
    SELECT 'raw_users' AS table_name, id_usuario AS key_value,
           ['nome', 'email', 'telefone', 'data_nascimento', 'genero', 'estado_civil', 'ocupacao', 'faixa_renda',
            'estado', 'dispositivo', 'data_ativacao'] AS names,
           [nome, email, telefone, data_nascimento::TEXT, genero, estado_civil, ocupacao, faixa_renda,
            estado, dispositivo, data_ativacao::TEXT] AS cells
    FROM raw_users
    UNION ALL
    SELECT 'raw_transactions', transaction_id,
           ['user_id', 'transaction_date', 'product_category', 'product_name', 'merchant_name', 'payment_method',
            'product_amount', 'transaction_fee', 'cashback', 'loyalty_points', 'status'],
           [user_id::TEXT, transaction_date::TEXT, product_category, product_name, merchant_name, payment_method,
            product_amount::TEXT, transaction_fee::TEXT, cashback::TEXT, loyalty_points::TEXT, status]
    FROM raw_transactions
), repeated AS (
    SELECT table_name, key_value, names, count(*) AS row_count, list(DISTINCT cells) AS variants
    FROM records WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT table_name, key_value, row_count, len(variants) AS distinct_rows,
       coalesce(array_to_string(list_filter(names, lambda name, i:
           len(list_filter(variants, lambda v: v[i] IS DISTINCT FROM variants[1][i])) > 0), ','), '')
           AS differing_columns
FROM repeated

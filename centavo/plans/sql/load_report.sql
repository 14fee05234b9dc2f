SELECT unnest(['bronze.users', 'silver.users', 'gold.dim_users']) AS table_name, count(*) AS row_count FROM raw_users
UNION ALL
SELECT unnest(['bronze.transactions', 'silver.transactions', 'gold.fact_transactions']), count(*) FROM raw_transactions

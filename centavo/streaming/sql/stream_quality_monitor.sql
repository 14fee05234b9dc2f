SELECT check_name, column_name, (SELECT count(*) FROM raw_transactions) AS rows_seen, unexpected_count, success
FROM dq_silver
WHERE table_name = 'silver.transactions'

SELECT * FROM gold_fact_transactions
ORDER BY transaction_date DESC NULLS LAST, COLUMNS(*) NULLS FIRST
LIMIT 5

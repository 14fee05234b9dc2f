WITH earlier AS (
    SELECT * FROM transaction_updates
    WHERE transaction_id IS NOT NULL AND updated_at < TIMESTAMP '2025-08-18'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) = 1
), both_states AS (
    SELECT false AS is_after, transaction_id, transaction_date, product_amount
    FROM raw_transactions ANTI JOIN earlier USING (transaction_id)
    UNION ALL
    SELECT false, transaction_id, transaction_date, product_amount FROM earlier WHERE NOT is_deleted
    UNION ALL
    SELECT true, transaction_id, transaction_date, product_amount FROM corrected_transactions
), recent AS (
    SELECT DISTINCT transaction_id AS recent_id FROM transaction_updates WHERE updated_at >= TIMESTAMP '2025-08-18'
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(product_amount) FILTER (NOT is_after), 0)::DECIMAL(28,2) AS tpv_before,
       coalesce(sum(product_amount) FILTER (is_after), 0)::DECIMAL(28,2) AS tpv_after,
       count(recent_id) > 0 AS rewritten
FROM both_states LEFT JOIN recent ON transaction_id = recent_id
GROUP BY ALL

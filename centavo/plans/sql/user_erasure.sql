WITH deleted AS (
    SELECT id_usuario AS user_id, true AS erased FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY updated_at DESC, update_id DESC) = 1 AND is_deleted
), counted AS (
    SELECT unnest(['bronze.users', 'silver.users', 'gold.dim_users']) AS table_name, count(*) AS rows_before,
           count(*) - count(erased) AS rows_after, count(erased) AS erased_rows,
           count(DISTINCT user_id) FILTER (erased) AS erased_users,
           count(DISTINCT user_id) FILTER (erased IS NULL) AS remaining_users,
           sum(tpv_lifetime) FILTER (erased IS NULL) AS amount
    FROM gold_dim_users LEFT JOIN deleted USING (user_id)
    UNION ALL
    SELECT unnest(['bronze.transactions', 'silver.transactions', 'gold.fact_transactions']), count(*), count(*),
           count(erased), count(DISTINCT user_id) FILTER (erased), count(DISTINCT user_id) FILTER (erased IS NULL),
           sum(product_amount)
    FROM raw_transactions LEFT JOIN deleted USING (user_id)
)
SELECT * EXCLUDE (amount),
       CASE WHEN table_name NOT LIKE '%.users' THEN coalesce(amount, 0) END::DECIMAL(28, 2) AS amount_after
FROM counted

WITH candidates AS (
    SELECT refund_id, 'id' AS kind, t.*
    FROM refunds r JOIN silver_transactions t ON t.transaction_id = r.transaction_id
    WHERE product_amount > 0 AND transaction_date <= refunded_at
    UNION ALL
    SELECT refund_id, 'details', t.*
    FROM refunds r JOIN silver_transactions t
        ON t.user_id = r.user_id AND t.merchant_name = upper(r.merchant_name) AND product_amount = refund_amount
    WHERE r.transaction_id IS NULL AND product_amount > 0 AND transaction_date <= refunded_at
), chosen AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY refund_id
        ORDER BY transaction_date DESC, transaction_id DESC NULLS LAST, product_amount DESC, cashback DESC NULLS LAST
    ) = 1
), in_cents AS (
    SELECT refund_id, refund_amount, cashback_reversed, kind, c.transaction_id, transaction_date, product_amount,
           (100 * coalesce(cashback, 0))::HUGEINT AS paid_out, (100 * product_amount)::HUGEINT AS price,
           least(greatest((100 * coalesce(refund_amount, 0))::HUGEINT, 0), price) AS refunded
    FROM refunds LEFT JOIN chosen c USING (refund_id)
)
SELECT refund_id, refund_amount, coalesce(kind, 'none') AS match_kind, transaction_id AS purchase_id,
       transaction_date AS purchase_date, product_amount AS purchase_amount,
       (sign(paid_out) * ((2 * abs(paid_out) * refunded + price) // (2 * price))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS cashback_due,
       CASE WHEN kind IS NOT NULL THEN greatest(cashback_due - coalesce(cashback_reversed, 0), 0) END::DECIMAL(28, 2)
           AS cashback_kept
FROM in_cents

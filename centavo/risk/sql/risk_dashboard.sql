WITH bursts AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id ORDER BY transaction_date RANGE INTERVAL 600 SECOND PRECEDING) AS burst
    FROM (SELECT DISTINCT transaction_id, user_id, transaction_date FROM raw_transactions)
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_date IS NOT NULL
), flagged AS (
    SELECT t.*, is_fraud, list_filter([
               CASE WHEN is_fraud THEN 'fraud' END,
               CASE WHEN status = 'PAID' AND gap_seconds IS NOT NULL THEN 'double_charge' END,
               CASE WHEN burst >= 5 THEN 'velocity' END,
               CASE WHEN o.amount IS NOT NULL THEN 'outlier' END,
               CASE WHEN is_ineligible THEN 'ineligible' END,
               CASE WHEN transaction_fee < cashback THEN 'negative_margin' END
           ], lambda signal: signal IS NOT NULL) AS signals
    FROM silver_transactions t
    LEFT JOIN fraud_verdicts USING (transaction_id)
    LEFT JOIN double_charges USING (transaction_id, user_id, merchant_name, product_amount, transaction_date)
    LEFT JOIN bursts USING (transaction_id, user_id, transaction_date)
    LEFT JOIN (SELECT DISTINCT user_id, transaction_date, true AS is_ineligible FROM ineligible_transactions)
        USING (user_id, transaction_date)
    LEFT JOIN (SELECT DISTINCT product_category AS category, product_amount AS amount FROM amount_outliers) o
        ON o.category IS NOT DISTINCT FROM t.product_category AND o.amount = t.product_amount
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start, risk_signal, count(*) AS transactions,
       count(DISTINCT user_id) AS users,
       coalesce(sum(product_amount), 0)::DECIMAL(28, 2) AS tpv,
       coalesce(sum(cashback), 0)::DECIMAL(28, 2) AS cashback,
       coalesce(sum(product_amount) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS fraud_tpv,
       coalesce(sum(cashback) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS fraud_cashback
FROM (SELECT *, unnest(list_append(signals, 'any')) AS risk_signal FROM flagged WHERE len(signals) > 0)
GROUP BY 1, 2

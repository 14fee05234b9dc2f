WITH cases AS (
    SELECT transaction_id, min(transaction_date) AS paid_at,
           min(reviewed_at) FILTER (is_fraud IS NOT NULL) AS decided_at,
           min(reviewed_at) FILTER (is_fraud) AS flagged_at,
           first(is_fraud ORDER BY reviewed_at, review_id) FILTER (is_fraud IS NOT NULL) AS first_verdict,
           last(is_fraud ORDER BY reviewed_at, review_id) FILTER (is_fraud IS NOT NULL) AS verdict
    FROM raw_transactions JOIN fraud_reviews USING (transaction_id)
    WHERE transaction_date IS NOT NULL
    GROUP BY transaction_id
)
SELECT date_trunc('month', paid_at)::DATE AS month_start, count(*) AS cases,
       count(*) - count(verdict) AS undecided_cases, count(*) FILTER (first_verdict <> verdict) AS overturned_cases,
       avg(date_diff('microsecond', paid_at, decided_at)) / 86400e6 AS mean_days_to_decision,
       count(*) FILTER (verdict) AS fraud_cases,
       count(*) FILTER (verdict AND flagged_at <= paid_at + INTERVAL 168 HOURS) / nullif(fraud_cases, 0)
           AS share_caught_in_time
FROM cases
GROUP BY 1

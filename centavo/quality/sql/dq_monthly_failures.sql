WITH outcomes AS (
    SELECT month_start,
           unnest([
               {'check_name': 'not_null', 'column_name': 'transaction_id', 'broken': transaction_id IS NULL},
               {'check_name': 'not_null', 'column_name': 'user_id', 'broken': user_id IS NULL},
               {'check_name': 'not_null', 'column_name': 'product_amount', 'broken': product_amount IS NULL},
               {'check_name': 'not_null', 'column_name': 'transaction_date', 'broken': transaction_date IS NULL},
               {'check_name': 'in_set', 'column_name': 'status', 'broken': status NOT IN ('PAID', 'FAILED', 'PENDING')}
           ], recursive := true)
    FROM payments
)
SELECT month_start, check_name, column_name, count(*) AS row_count, count(*) FILTER (broken) AS unexpected_count,
       unexpected_count / row_count AS unexpected_share
FROM outcomes
GROUP BY month_start, check_name, column_name

WITH checks AS (SELECT * FROM dq_silver UNION ALL SELECT * FROM dq_gold),
widths (table_name, column_count) AS (
    VALUES ('bronze.users', 13), ('bronze.transactions', 13), ('silver.users', 14), ('silver.transactions', 13),
           ('gold.dim_users', 21), ('gold.fact_transactions', 15)
)
SELECT table_name, row_count, column_count, count(success) AS checks_run,
       count(*) FILTER (NOT success) AS checks_failed, (SELECT bool_and(success) FROM checks) AS gate_passed
FROM load_report JOIN widths USING (table_name) LEFT JOIN checks USING (table_name)
GROUP BY table_name, row_count, column_count

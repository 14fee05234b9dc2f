SELECT table_name, CASE WHEN bool_and(success) THEN 'passed' ELSE 'failed' END AS outcome,
       count(*) AS checks_run, count(*) FILTER (NOT success) AS checks_failed
FROM (SELECT * FROM dq_bronze UNION ALL SELECT * FROM dq_silver UNION ALL SELECT * FROM dq_gold)
GROUP BY table_name

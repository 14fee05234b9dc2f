SELECT count(*) AS total_tests, count(*) FILTER (success) AS passed_tests,
       count(*) FILTER (NOT success) AS failed_tests, 0::BIGINT AS error_tables,
       round(100 * passed_tests / total_tests, 1) AS success_rate,
       failed_tests = 0 AS gate_passed, (failed_tests > 0)::INTEGER AS exit_code
FROM (SELECT * FROM dq_silver UNION ALL SELECT * FROM dq_gold)

SELECT 'gold.kpi_overall' AS table_name, count(*) AS row_count FROM kpi_overall
UNION ALL
SELECT 'gold.kpi_monthly_trend', count(*) FROM kpi_monthly_trend
UNION ALL
SELECT 'gold.kpi_new_users', count(*) FROM kpi_new_users
UNION ALL
SELECT 'gold.kpi_rolling_active_users', count(*) FROM kpi_rolling_active_users

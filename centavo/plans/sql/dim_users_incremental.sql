SELECT * FROM silver_users_merge LEFT JOIN user_metrics_incremental USING (user_id)

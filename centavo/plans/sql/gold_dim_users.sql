SELECT * FROM silver_users LEFT JOIN gold_user_metrics USING (user_id)

SELECT * FROM gold_user_metrics

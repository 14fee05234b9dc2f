-- Each user once, with the least value of every attribute.
SELECT user_id, min(COLUMNS(* EXCLUDE (user_id))) FROM silver_users WHERE user_id IS NOT NULL GROUP BY user_id

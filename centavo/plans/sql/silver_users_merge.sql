SELECT * FROM silver_users ANTI JOIN user_updates ON user_id = id_usuario
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, is_deleted)
FROM cleaned_user_records
WHERE update_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1 AND NOT is_deleted

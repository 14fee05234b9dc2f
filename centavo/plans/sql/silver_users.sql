SELECT * EXCLUDE (update_id, updated_at, is_deleted) FROM cleaned_user_records WHERE update_id IS NULL

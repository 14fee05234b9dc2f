SELECT id_usuario AS user_id, estado_civil, upper(replace(estado_civil, '/a', '')) AS marital_status FROM raw_users

SELECT id_usuario AS user_id, estado,
       coalesce((SELECT min(uf) FROM state_regions WHERE state_name = estado), estado) AS state
FROM raw_users

SELECT count(DISTINCT id_usuario) FILTER (year(data_ativacao) = 2025 AND month(data_ativacao) = 8) AS new_users,
       count(DISTINCT id_usuario) AS total_users, new_users / nullif(total_users, 0) AS new_user_share
FROM raw_users

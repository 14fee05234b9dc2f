SELECT id_usuario AS user_id, genero,
       CASE WHEN upper(genero) IN ('F', 'FEM') THEN 'FEMININO'
            WHEN upper(genero) IN ('M', 'MASC') THEN 'MASCULINO'
            ELSE 'OUTRO' END AS gender
FROM raw_users

SELECT id_usuario AS user_id, data_nascimento,
       CASE WHEN age < 18 THEN 'MENOR_18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
            WHEN age <= 45 THEN '36-45' WHEN age <= 60 THEN '46-60' ELSE '60+' END AS faixa_etaria
FROM (SELECT *, (DATE '2025-08-24' - data_nascimento) / 365.25 AS age FROM raw_users)

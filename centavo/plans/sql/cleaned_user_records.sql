-- The raw users and the records of the user feed, cleaned alike. The raw users have no update_id.
WITH records AS (
    SELECT *, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits,
           (DATE '2025-08-24' - data_nascimento) / 365.25 AS age
    FROM (SELECT * FROM raw_users UNION ALL BY NAME SELECT * FROM user_updates)
)
SELECT update_id, updated_at, is_deleted,
       id_usuario AS user_id, upper(nome) AS name, upper(email) AS email,
       CASE WHEN digits LIKE '550%' THEN '55' || digits[4:]
            WHEN digits LIKE '55%' AND length(digits) IN (12, 13) THEN digits
            WHEN digits LIKE '0%' AND length(digits) IN (10, 11) THEN '55' || digits[2:]
            WHEN length(digits) IN (10, 11) THEN '55' || digits
            ELSE digits END AS phone,
       data_nascimento AS birth_date,
       CASE WHEN upper(genero) IN ('F', 'FEM') THEN 'FEMININO'
            WHEN upper(genero) IN ('M', 'MASC') THEN 'MASCULINO'
            ELSE 'OUTRO' END AS gender,
       upper(replace(estado_civil, '/a', '')) AS marital_status,
       upper(ocupacao) AS occupation, upper(faixa_renda) AS income_range,
       coalesce((SELECT min(uf) FROM state_regions WHERE state_name = estado), upper(estado)) AS state,
       upper(dispositivo) AS device, data_ativacao AS activation_date,
       CASE WHEN age < 18 THEN 'MENOR_18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
            WHEN age <= 45 THEN '36-45' WHEN age <= 60 THEN '46-60' ELSE '60+' END AS faixa_etaria
FROM records

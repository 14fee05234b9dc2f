SELECT user_id, telefone,
       CASE phone_rule WHEN 'fix_550' THEN '55' || digits[4:] WHEN 'drop_zero' THEN '55' || digits[2:]
                       WHEN 'add_country' THEN '55' || digits ELSE digits END AS phone,
       phone_rule
FROM (
    SELECT id_usuario AS user_id, telefone, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits,
           CASE WHEN digits IS NULL THEN 'missing'
                WHEN digits LIKE '550%' THEN 'fix_550'
                WHEN digits LIKE '55%' AND length(digits) IN (12, 13) THEN 'already_valid'
                WHEN digits LIKE '0%' AND length(digits) IN (10, 11) THEN 'drop_zero'
                WHEN length(digits) IN (10, 11) THEN 'add_country'
                ELSE 'unchanged' END AS phone_rule
    FROM raw_users
)

SELECT phone_rule, length(phone)::INTEGER AS phone_length, count(*) AS user_rows,
       count(DISTINCT phone) AS distinct_phones,
       count(*) FILTER (phone LIKE '55%' AND length(phone) IN (12, 13)) AS well_formed_rows
FROM phone_normalize
GROUP BY ALL

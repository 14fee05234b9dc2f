WITH people AS (
    SELECT id_usuario, data_nascimento, regexp_replace(upper(strip_accents(nome)), '[^A-Z]', '', 'g') AS folded
    FROM raw_users
    WHERE folded <> ''
)
SELECT a.id_usuario AS user_id_a, b.id_usuario AS user_id_b,
       min(levenshtein(a.folded, b.folded))::INTEGER AS name_distance
FROM people a JOIN people b ON a.data_nascimento = b.data_nascimento AND a.id_usuario < b.id_usuario
WHERE levenshtein(a.folded, b.folded) <= 2
GROUP BY ALL

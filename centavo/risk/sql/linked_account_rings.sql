WITH RECURSIVE contacts AS (
    SELECT user_id, phone AS contact FROM silver_users WHERE length(phone) IN (12, 13)
    UNION
    SELECT user_id, email FROM silver_users WHERE email LIKE '%@%'
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM contacts a JOIN contacts b USING (contact)
    WHERE a.user_id <> b.user_id
), reached AS (
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id)
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size,
       coalesce(sum(total_cashback) OVER ring, 0)::DECIMAL(28,2) AS ring_cashback
FROM members LEFT JOIN gold_user_metrics USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)

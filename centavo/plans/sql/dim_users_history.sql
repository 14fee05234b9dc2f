WITH entries AS (
    SELECT * FROM (
        SELECT user_id, TIMESTAMP '1900-01-01' AS valid_from, NULL AS update_id, false AS is_deleted,
               income_range, occupation, device
        FROM user_profiles
        UNION ALL
        SELECT user_id, updated_at, update_id, is_deleted, income_range, occupation, device
        FROM cleaned_user_records WHERE update_id IS NOT NULL AND user_id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY update_id DESC NULLS LAST) = 1
), turns AS (
    SELECT * FROM entries
    WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER w
         OR income_range IS DISTINCT FROM lag(income_range) OVER w
         OR occupation IS DISTINCT FROM lag(occupation) OVER w
         OR device IS DISTINCT FROM lag(device) OVER w
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM turns
)
SELECT user_id, valid_from, valid_to, income_range, occupation, device, valid_to IS NULL AS is_current
FROM periods
WHERE NOT is_deleted

WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count,
           regexp_replace(strip_accents(spelling), '[^\p{L}\p{N}]', '', 'g') AS folded
    FROM (UNPIVOT silver_transactions ON product_category, payment_method, merchant_name
          INTO NAME column_name VALUE spelling)
    GROUP BY column_name, spelling
)
SELECT column_name, spelling, row_count,
       first(spelling) OVER most_common AS standard_spelling, first(row_count) OVER most_common AS standard_row_count
FROM spellings
WHERE folded <> ''
WINDOW most_common AS (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling)
QUALIFY spelling <> standard_spelling

WITH spellings AS (
    SELECT estado, regexp_replace(upper(strip_accents(estado)), '[^A-Z]', '', 'g') AS folded, count(*) AS user_rows
    FROM raw_users WHERE estado IS NOT NULL GROUP BY estado
), states AS (
    SELECT uf, regexp_replace(strip_accents(state_name), '[^A-Z]', '', 'g') AS name FROM state_regions
), best AS (
    SELECT estado, uf, CASE WHEN folded = uf THEN 1 WHEN folded = name THEN 2 ELSE 3 END AS kind
    FROM spellings JOIN states ON folded = uf OR levenshtein(folded, name) <= 1
    QUALIFY kind = min(kind) OVER (PARTITION BY estado)
)
SELECT estado, CASE WHEN count(best.uf) = 1 THEN min(best.uf) END AS uf,
       CASE count(best.uf) WHEN 0 THEN 'none' WHEN 1 THEN ['code', 'name', 'near'][min(kind)] ELSE 'ambiguous' END
           AS match_kind,
       user_rows
FROM spellings LEFT JOIN best USING (estado)
GROUP BY estado, user_rows

WITH active AS (SELECT DISTINCT day, buyer FROM payments WHERE buyer IS NOT NULL AND day IS NOT NULL)
SELECT activity_date,
       count(DISTINCT buyer) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT buyer) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT buyer) AS active_30d, active_1d / active_30d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM active) JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date

WITH RECURSIVE dealings AS (
    SELECT 'u' || user_id AS payer, 'm' || merchant_name AS shop, bool_or(is_fraud) AS has_fraud
    FROM silver_transactions LEFT JOIN fraud_verdicts USING (transaction_id)
    WHERE user_id IS NOT NULL AND merchant_name IS NOT NULL
    GROUP BY ALL
), edges AS (
    SELECT payer AS node, shop AS neighbour, has_fraud FROM dealings UNION ALL SELECT shop, payer, false FROM dealings
), nodes AS (
    SELECT node, count(*) AS degree,
           if(bool_or(has_fraud), 1 / (SELECT count(DISTINCT payer) FROM dealings WHERE has_fraud), 0) AS start
    FROM edges GROUP BY node
), scores AS (
    SELECT 0 AS iteration, node, degree, start AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, n.node, n.degree, 0.15 * n.start + 0.85 * sum(s.score / s.degree)
    FROM scores s JOIN edges e ON e.node = s.node JOIN nodes n ON n.node = e.neighbour
    WHERE iteration < 10
    GROUP BY iteration, n.node, n.degree, n.start
)
SELECT if(node LIKE 'u%', 'user', 'merchant') AS node_kind, if(node LIKE 'u%', node[2:], NULL)::BIGINT AS user_id,
       if(node LIKE 'm%', node[2:], NULL) AS merchant_name, score AS risk_score
FROM scores
WHERE iteration = 10

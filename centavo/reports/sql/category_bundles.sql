WITH RECURSIVE contents AS (
    SELECT DISTINCT buyer, month_start, product_category AS item
    FROM payments WHERE buyer IS NOT NULL AND month_start IS NOT NULL AND product_category IS NOT NULL
), everything AS (
    SELECT count(DISTINCT (buyer, month_start)) AS n FROM contents
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item) / (SELECT n FROM everything) AS share FROM contents
), subsets AS (
    SELECT buyer, month_start, item, item AS categories, 1 AS bundle_size, share AS expected FROM items
    UNION ALL
    SELECT s.buyer, s.month_start, i.item, s.categories || ' + ' || i.item, s.bundle_size + 1, s.expected * i.share
    FROM subsets s JOIN items i ON i.buyer = s.buyer AND i.month_start = s.month_start AND i.item > s.item
    WHERE s.bundle_size < 4
)
SELECT categories, bundle_size, count(*) AS baskets, count(*) / (SELECT n FROM everything) AS support,
       count(*) / (SELECT n FROM everything) / min(expected) AS lift
FROM subsets
WHERE bundle_size > 1
GROUP BY categories, bundle_size
HAVING count(*) * 100 >= (SELECT n FROM everything)

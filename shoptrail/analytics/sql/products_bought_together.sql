WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT visit_id, product_id FROM {{cart_adds}} WHERE purchased)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT visit_id) FROM bought) / (a.baskets * b.baskets) AS lift
FROM bought a JOIN bought b ON a.visit_id = b.visit_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2

SELECT product_id, count(DISTINCT visit_id) AS purchase_count
FROM {{cart_adds}}
WHERE purchased
GROUP BY ALL
ORDER BY purchase_count DESC, product_id
LIMIT 3

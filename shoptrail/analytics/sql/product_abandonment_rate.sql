SELECT *, abandoned / carts AS abandonment_rate,
       (rank() OVER (PARTITION BY product_category ORDER BY abandoned / carts DESC))::INTEGER AS place
FROM (
    SELECT product_category, page_name, count(DISTINCT visit_id) AS carts,
           count(DISTINCT visit_id) FILTER (NOT purchased) AS abandoned
    FROM {{cart_adds}}
    GROUP BY ALL
)

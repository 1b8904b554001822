WITH carts AS (
    SELECT DISTINCT visit_id, page_name, coalesce(visit_id IN {{purchasing_visits}}, false) AS purchased
    FROM {{named_events}} JOIN page_hierarchy USING (page_id)
    WHERE event_name = 'Add to Cart' AND product_id IS NOT NULL
)
SELECT page_name, page_views, cart_adds, count(*) FILTER (NOT purchased) AS cart_add_not_purchase,
       count(*) FILTER (purchased) AS cart_add_purchase
FROM {{product_level_summary}} LEFT JOIN carts USING (page_name)
GROUP BY page_name, page_views, cart_adds

SELECT CASE grouping(month_start, product_category, product_id)
           WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       month_start, product_category, product_id,
       count(*) FILTER (event_name = 'Page View') AS page_views,
       count(*) FILTER (event_name = 'Add to Cart') AS cart_adds,
       count(DISTINCT visit_id) AS visits,
       count(DISTINCT visit_id) FILTER (event_name = 'Add to Cart' AND purchased) AS buying_visits
FROM (
    SELECT *, date_trunc('month', event_time)::DATE AS month_start, visit_id IN {{purchasing_visits}} AS purchased
    FROM {{named_events}} JOIN page_hierarchy USING (page_id)
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND event_name IN ('Page View', 'Add to Cart')
)
GROUP BY ROLLUP (month_start, product_category, product_id)
HAVING count(*) > 0

-- Adds on product pages that have a visit, and whether that visit purchased.
SELECT *, visit_id IN {{purchasing_visits}} AS purchased
FROM {{named_events}} JOIN page_hierarchy USING (page_id)
WHERE event_name = 'Add to Cart' AND visit_id IS NOT NULL AND product_id IS NOT NULL

SELECT product_id, count(visit_id) AS purchase_count
FROM site_events JOIN page_hierarchy USING (page_id)
WHERE event_type = 3
GROUP BY ALL
ORDER BY purchase_count DESC, product_id NULLS LAST
LIMIT 3

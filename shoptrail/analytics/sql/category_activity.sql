SELECT product_category, count(*) FILTER (event_name = 'Page View') AS views,
       count(*) FILTER (event_name = 'Add to Cart') AS cart_adds
FROM site_events JOIN event_identifier USING (event_type) JOIN page_hierarchy USING (page_id)
WHERE product_category IS NOT NULL
GROUP BY ALL

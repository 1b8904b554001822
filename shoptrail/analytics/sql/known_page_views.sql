-- The same as page_views, as though unknown pages had never been viewed.
SELECT visit_id, page_id, page_name, purchased, coalesce(product_category, page_name) AS section,
       row_number() OVER visit AS step, lead(page_id) OVER visit AS next_page,
       lead(coalesce(product_category, page_name)) OVER visit AS next_section
FROM {{page_views}} JOIN page_hierarchy USING (page_id)
WINDOW visit AS (PARTITION BY visit_id ORDER BY event_time, page_id)

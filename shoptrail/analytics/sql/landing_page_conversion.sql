SELECT page_id, page_name, count(*) AS visits, count(*) FILTER (next_page IS NULL) AS bounces,
       count(*) FILTER (purchased) AS purchasing_visits,
       bounces / visits AS bounce_rate, purchasing_visits / visits AS purchase_rate
FROM {{page_views}} LEFT JOIN page_hierarchy USING (page_id)
WHERE step = 1
GROUP BY page_id, page_name

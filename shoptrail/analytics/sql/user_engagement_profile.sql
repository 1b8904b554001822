WITH owned AS (SELECT DISTINCT * EXCLUDE (received_at) FROM {{user_events}} WHERE event_time IS NOT NULL),
favourites AS (
    SELECT user_id, product_category AS favourite_category
    FROM owned JOIN page_hierarchy USING (page_id)
    WHERE event_name = 'Page View' AND product_category IS NOT NULL
    GROUP BY user_id, product_category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_category) = 1
)
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT event_time::DATE) AS active_days, count(DISTINCT visit_id) AS visits,
       count(DISTINCT visit_id) FILTER (event_name = 'Purchase') AS purchasing_visits,
       count(*) FILTER (event_name = 'Add to Cart') AS cart_adds, favourite_category
FROM (SELECT DISTINCT user_id FROM user_cookies WHERE user_id IS NOT NULL)
LEFT JOIN owned USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY ALL

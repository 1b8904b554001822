WITH visits AS (
    SELECT user_id, visit_id, min(event_time) AS visit_start_time, count(*) AS page_views,
           count(*) FILTER (event_name = 'Add to Cart') AS cart_adds,
           count(*) FILTER (event_name = 'Purchase') AS purchase,
           count(*) FILTER (event_name = 'Ad Impression') AS impressions,
           count(*) FILTER (event_name = 'Ad Click') AS click,
           string_agg(page_name, ', ' ORDER BY event_time NULLS LAST, page_name)
               FILTER (event_name = 'Add to Cart' AND product_id IS NOT NULL) AS cart_products
    FROM site_events
    JOIN event_identifier USING (event_type) JOIN page_hierarchy USING (page_id) JOIN user_cookies USING (cookie_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (cart_products), (
    SELECT first(campaign_name ORDER BY campaign_id, campaign_name) FROM campaign_identifier
    WHERE visit_start_time > start_date AND visit_start_time < end_date
      AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL
) AS campaign, cart_products
FROM visits

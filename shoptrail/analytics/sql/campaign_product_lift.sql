WITH distinct_events AS (
    SELECT DISTINCT * EXCLUDE (received_at), event_time::DATE AS day
    FROM {{named_events}} JOIN page_hierarchy USING (page_id)
),
phased AS (
    SELECT campaign_id, products, event_name, day BETWEEN start_date AND end_date AS is_during,
           start_date - day BETWEEN 1 AND end_date - start_date + 1 AS is_before
    FROM campaign_identifier LEFT JOIN distinct_events ON product_id = products
)
SELECT campaign_id, products AS product_id,
       count(*) FILTER (is_before AND event_name = 'Page View') AS views_before,
       count(*) FILTER (is_during AND event_name = 'Page View') AS views_during,
       count(*) FILTER (is_before AND event_name = 'Add to Cart') AS adds_before,
       count(*) FILTER (is_during AND event_name = 'Add to Cart') AS adds_during,
       adds_during / nullif(adds_before, 0) AS add_lift
FROM phased
GROUP BY campaign_id, products

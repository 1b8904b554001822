WITH counted AS (
    SELECT visit_id, min(event_time) AS visit_start_time, max(event_time) AS visit_end_time,
           count(*) FILTER (event_name = 'Page View') AS page_views,
           count(*) FILTER (event_name = 'Add to Cart') AS cart_adds,
           count(*) FILTER (event_name = 'Purchase') AS purchase,
           count(*) FILTER (event_name = 'Ad Impression') AS impressions,
           count(*) FILTER (event_name = 'Ad Click') AS click
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM {{named_events}} WHERE visit_id IS NOT NULL)
    GROUP BY ALL
),
owners AS (SELECT visit_id, min(user_id) AS user_id FROM site_events JOIN user_cookies USING (cookie_id) GROUP BY ALL)
SELECT visit_id, user_id, counted.* EXCLUDE (visit_id), (
    SELECT min(campaign_id) FROM campaign_identifier WHERE visit_start_time::DATE BETWEEN start_date AND end_date
) AS campaign_id
FROM counted LEFT JOIN owners USING (visit_id)
